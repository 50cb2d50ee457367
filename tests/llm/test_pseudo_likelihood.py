"""The network's gradient and probabilities; ordered text scores above the same words shuffled."""

from __future__ import annotations

import random

import numpy as np

from civicflow.llm import pseudo_likelihood as lm
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents


def test_ordered_text_beats_shuffled_text(spark):
    draw = random.Random(1)
    ring = [f"w{k}" for k in range(60)]

    def ordered(n):
        at = draw.randrange(60)
        return [ring[(at + k) % 60] for k in range(n)]

    texts = [" ".join(ordered(100)) for _ in range(600)]
    mixed = [" ".join(draw.sample(ordered(60), 60)) for _ in range(20)]
    plain = [" ".join(ordered(60)) for _ in range(20)]
    rows = lm.score_documents(documents(spark, texts + mixed + plain)).collect()
    mean = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert min(mean[620 + k] for k in range(20)) > max(mean[600 + k] for k in range(20))
    assert all(r.log_likelihood < 0 for r in rows)


def test_probabilities_sum_to_one():
    words = [b"a", b"b", b"c"]
    vocabulary = lm.Vocabulary(words, np.array([9, 5, 1]), np.full(lm.RARE_TOKENS, 2), np.full(lm.RARE_TOKENS, 2))
    network = lm.WindowNetwork(vocabulary.edge)
    _, scores = network.log_classes(np.array([[0], [1], [2], [vocabulary.edge]]))
    kinds = np.r_[np.ones(3), np.full(lm.RARE_TOKENS, 2)]
    used = np.unique(vocabulary.classes)
    assert abs((np.exp(scores[0][vocabulary.classes] + vocabulary.share) * kinds).sum() - np.exp(scores[0][used]).sum()) < 1e-5


def test_odd_and_empty_tables(spark, odd_dir):
    rows = lm.score_documents(documents(spark, ODD_TEXTS)).collect()
    assert [r.n_words for r in sorted(rows, key=lambda r: r.doc_id)] == [len((t or "").encode().split()) for t in ODD_TEXTS]
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) for r in rows)
    assert lm.score_documents(documents(spark, [])).count() == 0
    assert lm.document_scores(spark, odd_dir).count() == read_table(spark, odd_dir, "documents").count()
