"""Jobs that read landed files, repair period texts, and write plain-text and workbook output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources import files, workbook
from civicflow.sources.tables import Tables

FULL_RANGE = r"^\d{4}.\d{1,2}.\d{1,2}-\d{4}.\d{1,2}.\d{1,2}$"
MONTH_RANGE = r"^(\d{4})\.(\d{1,2})-(\d{4})\.(\d{1,2})$"
ONE_MONTH = r"^(\d{4})\.(\d{1,2})$"


def _month_start(year: Column, month: Column) -> Column:
    """First day of a month; months past 12 roll into later years."""
    return F.add_months(F.make_date(year.try_cast("int"), F.lit(1), F.lit(1)), month.try_cast("int") - 1)


def _dotted(day: Column) -> Column:
    return F.concat_ws(".", F.year(day), F.month(day), F.dayofmonth(day))


def standardized_period(text: Column) -> Column:
    """A period text as 'y.m.d-Y.M.D'.

    A full day range (any single separator character) is kept as it is; 'y.m-y.m' spans
    the first day of the first month to the last day of the second; 'y.m' spans one
    month. Anything else is NULL. Numbers are written without padding.
    """

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    start2 = _month_start(g(MONTH_RANGE, 1), g(MONTH_RANGE, 2))
    end2 = F.last_day(_month_start(g(MONTH_RANGE, 3), g(MONTH_RANGE, 4)))
    start1 = _month_start(g(ONE_MONTH, 1), g(ONE_MONTH, 2))
    return (
        F.when(text.rlike(FULL_RANGE), text)
        .when(text.rlike(MONTH_RANGE), F.concat(_dotted(start2), F.lit("-"), _dotted(end2)))
        .when(text.rlike(ONE_MONTH), F.concat(_dotted(start1), F.lit("-"), _dotted(F.last_day(start1))))
    )


def repair_periods(rows: DataFrame) -> DataFrame:
    """``(file_name, row_no, no, time_text, standardized)`` for workbook rows of periods."""
    ref = F.trim(F.col("ref_no"))
    no = F.when(ref.rlike(r"^\d+$"), ref.try_cast("int"))
    return rows.select("file_name", "row_no", no.alias("no"), "time_text", standardized_period(F.col("time_text")).alias("standardized"))


def date_range_repair_from_workbooks(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Read period sheets from a folder of workbooks, repair them, write one sorted workbook."""
    rows = workbook.read_workbooks(spark, folder, ["ref_no", "time_text"])
    repaired = repair_periods(rows)
    out = out_folder or scratch_path(spark, "date_ranges_repaired")
    manifest = workbook.write_sorted_workbooks(
        repaired.select("no", "time_text", "standardized", "file_name", "row_no"),
        out,
        ["no", "file_name", "row_no"],
        ["no", "time", "standardizedTime", "file", "row"],
    )
    workbook.manifest_done(manifest)
    return repaired


def text_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write grade rows as 'student,subject,grade' lines (a NULL grade left out) and read them back."""
    grades = Tables(spark, data_dir).exam_grades
    lines = grades.select(F.concat_ws(",", "student", "subject", F.col("grade").cast("string")).alias("value"))
    path = out_path or scratch_path(spark, "grade_lines")
    files.write_lines(lines, path)
    return files.read_lines(spark, path, returns=True)


TEXT_SINK_SQL = "SELECT concat_ws(',', student, subject, CAST(grade AS VARCHAR)) AS value FROM exam_grades"
