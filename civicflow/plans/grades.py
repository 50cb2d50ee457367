"""Exam-grade reports: pivot to one row per student, value lists, subject sets, averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.sources import catalog
from civicflow.sources.tables import Tables

#: Subjects of the wide grade sheet and their column names (maths, English, Chinese).
PIVOT_SUBJECTS = {"数学": "sx", "英语": "yy", "语文": "yw"}

GRADE_COLUMNS = "student string, subject string, grade int"


def grades_pivot(grades: DataFrame) -> DataFrame:
    """One row per student, one column per listed subject; the smallest non-NULL grade wins.

    With the subject values given, Spark plans the pivot as a single aggregation with
    conditional ``min`` per subject, so partial aggregation still happens map-side.
    """
    wide = grades.groupBy("student").pivot("subject", list(PIVOT_SUBJECTS)).agg(F.min("grade"))
    return wide.select("student", *[F.col(s).alias(c) for s, c in PIVOT_SUBJECTS.items()])


def exam_grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grades into a newly created table by appending, then pivot it."""
    grades = Tables(spark, data_dir).exam_grades
    name = catalog.create_table(spark, "exam_grades", GRADE_COLUMNS)
    catalog.append(grades.select("student", "subject", "grade"), name)
    return grades_pivot(spark.table(name))


def grade_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's non-NULL grades as a sorted list, folded into their total.

    A student's list is bounded by that student's own rows.
    """
    grades = Tables(spark, data_dir).exam_grades
    listed = grades.groupBy("student").agg(F.sort_array(F.collect_list("grade")).alias("grades"))
    total = F.aggregate(
        "grades", F.lit(None).cast("bigint"), lambda acc, g: F.coalesce(acc, F.lit(0).cast("bigint")) + g
    )
    return listed.select("student", "grades", total.alias("total"))


def subjects_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects of each student, sorted by code point, and the first of them."""
    grades = Tables(spark, data_dir).exam_grades
    sets = grades.groupBy("student").agg(F.sort_array(F.collect_set("subject")).alias("subjects"))
    return sets.select("student", "subjects", F.get("subjects", 0).alias("first_subject"))


def grade_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average grade per subject as a double; NULL when a subject has no grade."""
    grades = Tables(spark, data_dir).exam_grades
    return grades.groupBy("subject").agg(
        (F.sum("grade") / F.count("grade")).cast("double").alias("avg_grade")
    )


def grade_integer_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average grade per subject truncated toward zero; NULL when a subject has no grade."""
    grades = Tables(spark, data_dir).exam_grades
    n = F.count("grade")
    exact = F.sum("grade").cast("decimal(38,0)") / n
    return grades.groupBy("subject").agg(F.when(n > 0, exact.cast("bigint")).alias("avg_grade"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty grade table, append the maths rows, then all other rows."""
    grades = Tables(spark, data_dir).exam_grades.select("student", "subject", "grade")
    name = catalog.create_table(spark, "grade_batches", GRADE_COLUMNS)
    catalog.append(grades.where(F.col("subject") == "数学"), name)
    catalog.append(grades.where(F.col("subject") != "数学"), name)
    return spark.table(name)


EXAM_GRADE_PIVOT_SQL = """
SELECT student,
       min(CASE WHEN subject = '数学' THEN grade END) AS sx,
       min(CASE WHEN subject = '英语' THEN grade END) AS yy,
       min(CASE WHEN subject = '语文' THEN grade END) AS yw
FROM exam_grades GROUP BY student
"""

GRADE_VALUE_LISTS_SQL = """
SELECT student,
       coalesce(list_sort(list(grade) FILTER (WHERE grade IS NOT NULL)), []::INTEGER[]) AS grades,
       sum(grade)::BIGINT AS total
FROM exam_grades GROUP BY student
"""

SUBJECTS_PER_STUDENT_SQL = """
SELECT student, list_sort(list(DISTINCT subject)) AS subjects,
       list_sort(list(DISTINCT subject))[1] AS first_subject
FROM exam_grades GROUP BY student
"""

GRADE_AVERAGE_SQL = """
SELECT subject, CASE WHEN count(grade) > 0 THEN sum(grade)::DOUBLE / count(grade) END AS avg_grade
FROM exam_grades GROUP BY subject
"""

GRADE_INTEGER_AVERAGE_SQL = """
SELECT subject, CASE WHEN count(grade) > 0 THEN trunc(sum(grade)::DOUBLE / count(grade))::BIGINT END AS avg_grade
FROM exam_grades GROUP BY subject
"""

TABLE_APPEND_SQL = "SELECT student, subject, grade FROM exam_grades"
