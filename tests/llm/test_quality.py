import math
from collections import Counter, defaultdict

import pytest

from boletim.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from boletim.llm.quality import classify_quality, select_trusted_ids
from boletim.sources.tables import read_table
from tests.llm.corpora import documents, odd_rows, generate_text, texts_by_id
from tests.support.rows import read_table_rows


class ReferenceModel:
    """Dictionary-based implementation of the standard interpolated Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[length] = Counter(counts.values()), FALLBACK_DISCOUNTS
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        data = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def chance(self, ngram):
        backoff_prob = self.chance(ngram[1:]) if ngram[1:] else 1 / 256
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        bits = -sum(
            count * math.log2(self.chance(ngram))
            for ngram, count in ngram_counts.items()
        )
        return 2 ** (bits / ngram_counts.total())


@pytest.mark.parametrize("order", [2, 5])
def test_perplexities_match_reference_model(spark, in_small_parts, corpus_dir, order):
    texts = [row["text"] for row in read_table_rows(corpus_dir, "documents")[:12]] + [
        None,
        "",
        "😀",
    ]
    reference = ReferenceModel(texts[5:], order)
    context = b" the"[5 - order :]
    assert math.isclose(
        sum(reference.chance(context + bytes([byte])) for byte in range(256)), 1
    )

    model = KneserNeyModel.train(documents(spark, enumerate(texts[5:])), order)
    texts.append("the end of it " * 90_000)
    actual = (
        model.perplexities(documents(spark, enumerate(texts))).sort("doc_id").collect()
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        list(map(reference.perplexity, texts))
    )


def test_accuracy_on_held_out_labels(spark, corpus_dir):
    labels = read_table(spark, corpus_dir, "labels")
    trusted_ids = select_trusted_ids(labels.filter("doc_id % 2 = 0"))
    classified = classify_quality(
        read_table(spark, corpus_dir, "documents"), trusted_ids
    )
    held_out = (
        classified.join(labels, "doc_id")
        .filter("doc_id % 2 = 1")
        .select("quality", "keep")
    )
    confusion_matrix = Counter(held_out.collect())
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_applies_per_language_thresholds_and_handles_edge_cases(spark, in_small_parts):
    # Synthetic low-quality documents: a single repeated word and symbol-heavy text.
    low_quality = [
        (200, "bado " * 100, "pt"),
        (201, generate_text(0, 100).replace(" ", "### "), "pt"),
    ]
    rows = (
        [(i, generate_text(i, 100), "pt") for i in range(60)] + low_quality + odd_rows()
    )
    rows += [(i, generate_text(i, 100).upper(), "unlabelled") for i in range(100, 110)]
    rows.append((110, "To.", "pt"))
    trusted_ids = (
        spark.range(-5, 40).union(spark.sql("VALUES (1), (NULL)")).toDF("doc_id")
    )
    actual = classify_quality(documents(spark, rows), trusted_ids).collect()
    assert sorted(row.doc_id for row in actual) == list(texts_by_id(rows))
    assert {row.doc_id for row in actual if row.lang and not row.keep} == {200, 201}
    assert len({(row.lang, row.max_perplexity) for row in actual}) == 3


@pytest.mark.parametrize("lang", ["unlabelled", None])
def test_low_quality_text_does_not_set_threshold_for_unlabelled_language(spark, lang):
    high_quality = [
        (i, generate_text(i, 100), "pt" if i < 60 else lang) for i in range(90)
    ]
    # Synthetic low-quality documents: symbol-heavy text.
    low_quality = [
        (i, generate_text(i, 100).replace(" ", "### "), lang) for i in range(100, 110)
    ]
    empty = [(i, "", lang) for i in range(200, 250)]
    trusted_ids = spark.range(60).toDF("doc_id")
    actual = classify_quality(
        documents(spark, high_quality + low_quality + empty), trusted_ids
    ).collect()
    assert {row.doc_id for row in actual if row.keep} == set(range(90))


def test_rejects_only_empty_texts_without_trusted_documents(spark):
    docs = documents(spark, [(1, "one"), (2, "#$%" * 99), (3, None), (4, "")])
    classified = classify_quality(docs, docs.limit(0)).sort("doc_id")
    assert [row.keep for row in classified.collect()] == [True, True, False, False]
