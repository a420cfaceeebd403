"""Tests that the sharded Kneser-Ney model matches a reference model and its thresholds separate junk from prose.

The junk texts are synthetic test data.
"""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, udf

from playmart.llm import kneser_ney, quality, queries
from playmart.llm.tasks import prepare_executors
from playmart.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    counting_unpacked_rows,
    make_docs,
    generate_text,
    with_conflicting_columns,
    with_edge_cases,
)
from tests.support import NO_BROADCASTS, assert_same_rows, data_dir, settings

SCHEMA = "doc_id bigint, lang string, text string"
CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[.,]", "[^a-zA-Z0-9.,]")
STUTTER = (False,) * len(CLASSES)


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.words = {word for text in texts for word in (text or "").split()}
        self.shapes = Counter(product((False, True), repeat=len(CLASSES))) + Counter(
            map(self.shape, self.words)
        )
        self.symbols = self.words | set(self.shapes)
        counts = Counter(
            gram for text in texts for gram in self.trigrams(text, skipped=STUTTER)
        )
        self.orders = {}
        for order in (3, 2, 1):
            counts_by_context = defaultdict(dict)
            for gram, count in counts.items():
                counts_by_context[gram[:-1]][gram[-1]] = count
            self.orders[order] = counts_by_context, self.discounts(
                Counter(counts.values())
            )
            counts = Counter(gram[1:] for gram in counts)

    @staticmethod
    def discounts(count_freq):
        if all(count_freq[count] for count in (1, 2, 3, 4)):
            estimates = [
                k
                - (k + 1)
                * count_freq[1]
                / (count_freq[1] + 2 * count_freq[2])
                * count_freq[k + 1]
                / count_freq[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    @staticmethod
    def shape(word):
        return tuple(bool(re.search(char_class, word)) for char_class in CLASSES)

    def trigrams(self, text, skipped=None):
        words, symbols = (text or "").split(), ["\tstart"] * 2
        for i, word in enumerate(words):
            token = word if word in self.words else self.shape(word)
            symbols.append(STUTTER if words[max(i - 3, 0) : i] == [word] * 3 else token)
        symbols = [symbol for symbol in symbols if symbol != skipped]
        return list(zip(symbols, symbols[1:], symbols[2:], strict=False))

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        if gram[-1] in self.shapes:
            return (
                self.probability((*gram[:-1], "\tunknown"))
                * self.shapes[gram[-1]]
                / self.shapes.total()
            )
        counts_by_context, discounts = self.orders[len(gram)]
        next_counts = counts_by_context.get(gram[:-1])
        if not next_counts:
            return self.probability(gram[1:])
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.probability(gram[1:])
        ) / sum(next_counts.values())

    def perplexity(self, text):
        trigram_counts = Counter(self.trigrams(text))
        surprisal = -sum(
            count * math.log(self.probability(gram))
            for gram, count in trigram_counts.items()
        )
        return math.exp(surprisal / trigram_counts.total()) if trigram_counts else None


@pytest.mark.parametrize(
    "shard_words, joins",
    [(kneser_ney.SHARD_WORDS, {}), ((150, 150), NO_BROADCASTS)],
    ids=["one_shard", "many_shards"],
)
def test_perplexities_match_reference_model(spark, shard_words, joins):
    rng = random.Random(4)
    trusted_texts = [
        generate_text(rng, 60).capitalize() + ". a a a a a 7" for _ in range(100)
    ] + [None, ""]
    texts = [
        *trusted_texts[95:],
        *(generate_text(rng, n_words) for n_words in (1, 2, 3, 200)),
        "WIN$$$ " * 9,
        "ka lo " * 900_000,
    ]
    with settings(spark, joins):
        model = kneser_ney.train_model(
            make_docs(spark, enumerate(trusted_texts)), shard_words
        )
        actual = sorted(
            kneser_ney.compute_perplexity(
                model, make_docs(spark, enumerate(texts))
            ).collect()
        )

    reference = ReferenceKneserNeyModel(trusted_texts)
    assert model.smoothing.words == len(reference.words)
    assert model.smoothing.bigrams == sum(map(len, reference.orders[2][0].values()))
    assert model.smoothing.discounts[1].tolist() != list(kneser_ney.FALLBACK_DISCOUNTS)
    assert sum(
        reference.probability(("ka", "lo", symbol)) for symbol in reference.symbols
    ) == pytest.approx(1)
    assert [row.n_words for row in actual] == [
        len((text or "").split()) for text in texts
    ]
    expected = (reference.perplexity(text) for text in texts)
    assert [row.perplexity for row in actual] == [
        value and pytest.approx(value, rel=5e-4) for value in expected
    ]


def test_trusted_words_have_lower_perplexity_than_unseen_words(spark):
    words = [f"w{i}" for i in range(70_000)] + ["long" * 50]
    trusted_texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    texts = [
        "w70000",
        "long" * 51,
        "w1",
        "w69999",
        words[-1],
        trusted_texts[-2],
        " ".join(words[::-1_000]),
    ]
    model = kneser_ney.train_model(make_docs(spark, enumerate(trusted_texts)))
    scored_df = kneser_ney.compute_perplexity(model, make_docs(spark, enumerate(texts)))
    perplexities = [row.perplexity for row in sorted(scored_df.collect())]
    assert min(perplexities[:2]) > max(perplexities[2:])
    assert perplexities == pytest.approx(
        list(map(ReferenceKneserNeyModel(trusted_texts).perplexity, texts)), rel=5e-4
    )


def test_rejects_lowercase_gibberish(spark):
    rng = random.Random(6)
    input_dir = data_dir("sf0.1")
    # Synthetic words made of random letters.
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(2_000)
    ]
    texts = [
        " ".join(words[start : start + 200]) for start in range(0, len(words), 200)
    ]
    junk_df = create_small_dataframe(
        spark,
        [(-1, lang, text) for lang in ("en", "de", "fr", "es") for text in texts],
        SCHEMA,
    )
    docs_df = (
        queries.read_table(spark, input_dir, "documents")
        .select(junk_df.columns)
        .union(junk_df)
    )
    classified_df = quality.classify_quality(
        docs_df, queries.trusted_text(spark, input_dir)
    )
    assert Counter(
        row.keep for row in classified_df.filter("doc_id = -1").collect()
    ) == {False: 40}


def test_drops_junk_and_keeps_prose_in_every_language(spark):
    rng = random.Random(5)
    syllables_by_lang = {
        "plain": ["ka", "lo"],
        "varied": ["su", "te", "mi", "ra", "no", "pe", "di"],
        None: ["zo", "vu", "xi"],
    }
    trusted_rows = [
        (0, lang, generate_text(rng, 150, syllables))
        for lang, syllables in syllables_by_lang.items()
        for _ in range(80)
    ]
    good_rows = [
        (n, lang, generate_text(rng, 150, syllables))
        for lang, syllables in syllables_by_lang.items()
        for n in [*range(9), None]
    ]
    good_rows += [
        good_rows[0],
        (3, "never trusted", good_rows[0][2]),
        (4, "plain", "ka suteno"),
    ]
    bad_rows = [
        (1, lang, text)
        for lang in syllables_by_lang
        for text in (None, "", " \n", "BUY!! NOW!! " * 20, "ka " * 50)
    ]
    # This text is typical of one language, but far exceeds the other's perplexity threshold.
    bad_rows += [(2, "plain", good_rows[10][2])]

    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, good_rows + bad_rows, SCHEMA)
    )
    filtered_df = quality.drop_low_quality(
        docs_df, create_small_dataframe(spark, trusted_rows, SCHEMA)
    )
    assert_same_rows(filtered_df.select("doc_id", "lang", "text"), good_rows)
    assert_conflicting_columns_preserved(filtered_df)


def test_high_junk_volume_does_not_raise_thresholds(spark):
    rng = random.Random(7)
    trusted_rows = [
        (0, lang, generate_text(rng, 150)) for lang in ("en", "de") for _ in range(80)
    ] + [(0, "fr", "ka lo")]
    doc_counts = {"en": 100, "de": 10, "fr": 5, "never trusted": 5}
    good_rows = [
        (1, lang, generate_text(rng, 150))
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    # Synthetic junk: one duplicated text makes up a third of all rows, and distinct junk outnumbers prose in two languages.
    duplicate_junk = [
        (2, lang, "BUY!! NOW!! " * 20) for lang in ("de", "never trusted")
    ] * 40
    distinct_junk = [
        (3, lang, f"WIN$$$ {i}!! " * 20) for lang in ("de", "fr") for i in range(20)
    ]
    docs_df = create_small_dataframe(
        spark, good_rows + duplicate_junk + distinct_junk, SCHEMA
    )
    classified_df = quality.classify_quality(
        docs_df, create_small_dataframe(spark, trusted_rows, SCHEMA)
    )
    assert Counter(row.doc_id for row in classified_df.filter("keep").collect()) == {
        1: len(good_rows)
    }


def test_keeps_all_nonempty_documents_without_trusted_text(spark):
    rows = [
        (1, "en", "a b c"),
        (1, "en", "a b c"),
        (None, None, "$$$"),
        (2, "en", None),
    ]
    classified_df = quality.classify_quality(
        create_small_dataframe(spark, rows, SCHEMA),
        create_small_dataframe(spark, [], SCHEMA),
    )
    assert_same_rows(
        classified_df.select("doc_id", "n_words", "keep"),
        [(1, 3, True)] * 2 + [(None, 1, True), (2, 0, False)],
    )


def test_document_is_trusted_only_if_all_labels_are_good(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (None, 1, 0),
    ]
    docs_df = create_small_dataframe(
        spark, [(doc_id, "en", "text") for doc_id in (1, 2, 3, 4, 5, 6, None)], SCHEMA
    )
    trusted_df = quality.filter_trusted_documents(
        docs_df,
        create_small_dataframe(spark, labels, "doc_id bigint, quality int, toxic int"),
    )
    assert_same_rows(trusted_df.select("doc_id"), [(1,), (4,)])


def test_predicts_held_out_labels(spark):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    trusted_df = quality.filter_trusted_documents(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    predictions = dict(
        quality.classify_quality(docs_df, trusted_df).select("doc_id", "keep").collect()
    )
    confusion = Counter(
        (row.quality, predictions[row.doc_id])
        for row in labels_df.filter("doc_id % 2 = 1").collect()
    )
    assert (
        confusion[1, False] < 0.01 * confusion[1, True]
        and confusion[0, True] < 0.05 * confusion[0, False]
    )


def test_shard_replicas_scale_with_lookup_volume_relative_to_shard_size(spark):
    def make_texts(count):
        return spark.range(count, numPartitions=2).selectExpr(
            "concat('the word ', id, ' is new') AS text"
        )

    layout = kneser_ney.train_model(make_texts(2_000)).layout
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert kneser_ney._plan_shard_replicas(make_texts(2_000), layout).tolist() == [
            1
        ]
        assert (
            30 < kneser_ney._plan_shard_replicas(make_texts(100_000), layout).sum() < 90
        )


def test_scoring_partitions_are_capped_by_shard_replica_count(spark):
    docs_df = make_docs(spark, enumerate(["ka lo su", "lo su te"]))
    model = kneser_ney.train_model(docs_df)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert kneser_ney.compute_perplexity(model, docs_df).rdd.getNumPartitions() == 1


@pytest.fixture(scope="module")
def models(spark):
    """Train two models on the same data: one with a single shard, one with enough shards to need `MAX_PASSES` scoring passes."""
    rng = random.Random(8)
    trusted_df = make_docs(spark, enumerate(generate_text(rng, 60) for _ in range(100)))
    unsharded = kneser_ney.train_model(trusted_df)
    sharded = kneser_ney.train_model(trusted_df, (100, 100))
    assert (unsharded.layout.shards, sharded.layout.shards) == (
        1,
        kneser_ney.MAX_PASSES * kneser_ney.SHARDS_PER_PASS,
    )
    return unsharded, sharded


def test_multi_pass_scoring_unpacks_each_row_once(spark, models):
    rng, (unsharded, sharded) = random.Random(9), models
    rows = with_edge_cases(
        [generate_text(rng, 40) for _ in range(30)] + ["ka lo mi"] * 30
    )
    with counting_unpacked_rows(spark) as unpacked_count:
        sharded_rows = kneser_ney.compute_perplexity(
            sharded, make_docs(spark, rows)
        ).collect()
    assert_same_rows(
        kneser_ney.compute_perplexity(unsharded, make_docs(spark, rows)), sharded_rows
    )
    assert unpacked_count.value == len(rows)


def test_multi_pass_scoring_handles_nondeterministic_partitioning(spark, models):
    rng = random.Random(10)
    # Range partition boundaries come from a sample, which Spark redraws for every job.
    docs_df = make_docs(
        spark, enumerate(generate_text(rng, 5) for _ in range(5_000))
    ).repartitionByRange(3, "doc_id")
    assert_same_rows(
        *(kneser_ney.compute_perplexity(model, docs_df).collect() for model in models)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " "), (3, "ka")]], ids=["no_rows", "hardly_a_word"]
)
def test_multi_pass_scoring_handles_empty_passes(spark, models, rows):
    unsharded_rows, sharded_rows = (
        kneser_ney.compute_perplexity(model, make_docs(spark, rows)).collect()
        for model in models
    )
    assert sorted(sharded_rows) == sorted(unsharded_rows) and len(sharded_rows) == len(
        rows
    )


def test_rejects_texts_that_change_between_passes(spark, models):
    nondeterministic_udf = udf(
        lambda _: f"ka lo {TaskContext.get().stageId()}"
    ).asNondeterministic()
    docs_df = spark.range(3, numPartitions=1).select(
        col("id").alias("doc_id"), nondeterministic_udf("id").alias("text")
    )
    with pytest.raises(Exception, match="changed between two passes"):
        kneser_ney.compute_perplexity(models[1], docs_df).collect()


def test_training_leaves_only_model_counts_on_disk(spark, tmp_path, monkeypatch):
    docs_df = make_docs(spark, enumerate(["ka lo su", "lo su te"]))
    prepare_executors(spark)
    monkeypatch.setattr(
        "playmart.storage.scratch._shared_folder", lambda _spark: str(tmp_path)
    )
    model = kneser_ney.train_model(docs_df)
    expected_files = {uri.rpartition("/")[2] for uri in model.counts.inputFiles()}
    assert {path.name for path in tmp_path.rglob("*.parquet")} == expected_files
