"""Test the language model against exact seating enumeration, a sequential Gibbs sampler and reference counts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayrank.llm import jobs, language_model, packets
from stayrank.llm.language_model import PitmanYor, score_documents
from stayrank.llm.seating import StirlingRatios, sample_table_counts
from tests.llm import corpus
from tests.support import assert_same_rows, query_rows

END_TOKEN = ""


def tokens(text):
    return [*corpus.tokenize_lowercase(text), END_TOKEN]


def reference_base_scores(rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        doc_tokens = tokens(text)
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        yield doc_id, is_training(doc_id), len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def enumerate_seatings(num_customers):
    """Yield every seating arrangement of ``num_customers`` customers as a list of table sizes."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


class ChineseRestaurantSampler:
    """Reference Gibbs sampler for the Chinese restaurant process that reseats one customer at a time."""

    def __init__(self, parent, rng, vocabulary_size, model=PitmanYor()):
        self.parent = parent
        self.rng = rng
        self.vocabulary = vocabulary_size
        self.model = model
        self.tables = defaultdict(list)
        self.customers = 0
        self.table_count = 0

    def weights(self, word):
        base_prob = (
            self.parent.chance(word) if self.parent else 1 / (self.vocabulary + 1)
        )
        new_table_weight = (
            self.model.strength + self.model.discount * self.table_count
        ) * base_prob
        return [
            *(size - self.model.discount for size in self.tables[word]),
            new_table_weight,
        ]

    def chance(self, word):
        return sum(self.weights(word)) / (self.model.strength + self.customers)

    def move(self, word, delta):
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        new_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[word], self.customers = [
            size for size in new_sizes if size
        ], self.customers + delta
        if len(self.tables[word]) != len(sizes):
            self.table_count += delta
            if self.parent:
                self.parent.move(word, delta)


def test_sampled_table_counts_match_exact_distribution():
    num_customers = 7
    discount = 0.75
    num_samples = 20_000
    expected = np.zeros(num_customers + 1)
    for sizes in enumerate_seatings(num_customers):
        seating_weight = math.prod(
            occupancy - discount for size in sizes for occupancy in range(1, size)
        )
        expected[len(sizes)] += seating_weight * math.prod(
            0.3 + 0.2 * count for count in range(1, len(sizes))
        )
    quantiles = (np.arange(num_samples) + 0.5) / num_samples
    samples = sample_table_counts(
        np.full(num_samples, num_customers),
        discount,
        lambda _, counts: 0.3 + 0.2 * counts,
        quantiles,
    )
    assert np.bincount(
        samples, minlength=num_customers + 1
    ) / num_samples == pytest.approx(expected / expected.sum(), abs=1e-4)


@pytest.mark.parametrize("discount", [0.2, 0.75, 0.95])
@pytest.mark.parametrize("weight", [0.5, 40.0, 5000.0])
def test_mean_table_count_matches_exact_stirling_mean_for_many_customers(
    discount, weight
):
    num_customers = 1500
    table_counts = np.arange(1, 1501)
    log_ratios = StirlingRatios(discount, num_customers)(
        np.full(num_customers, num_customers), table_counts
    ) + math.log(weight)
    log_weights = np.cumsum(log_ratios) - log_ratios
    expected_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    quantiles = (np.arange(400) + 0.5) / 400
    samples = sample_table_counts(
        np.full(400, num_customers),
        discount,
        lambda _, counts: np.full(len(counts), weight),
        quantiles,
    )
    assert samples.mean() == pytest.approx(expected_mean, rel=0.01, abs=0.5)


def test_packet_round_trip_preserves_values_and_order():
    numbers = np.array([0, 255, 256, -1, 2**40, 7])
    shard_ids = np.array([1, 0, 1, 1, 0, 300])
    words = pa.array(
        [b" ", b"a ", b"\xff\x00 ", b"long" * 99 + b" ", b"b ", b"c "],
        pa.large_binary(),
    )
    packet_table = pa.concat_tables(
        [
            packets.packets_to_table(
                packets.send(shard_ids, n=numbers, w=words), sender
            )
            for sender in (9, 2)
        ]
    )
    inbox = packets.Inbox(1, packet_table.filter(packet_table["shard"].to_numpy() == 1))
    assert inbox.numbers("n").tolist() == [0, 256, -1] * 2
    assert np.repeat(*inbox.senders("n")).tolist() == [2, 2, 2, 9, 9, 9]
    assert inbox.words("w").to_pylist() == words.take([0, 2, 3]).to_pylist() * 2
    assert len(inbox.numbers("absent")) == len(inbox.words("absent")) == 0


def test_scores_match_reference_sampler(spark):
    rows = [
        (doc_id, corpus.generate_prose(doc_id, 60, line_words=60))
        for doc_id in range(60)
    ]
    scored_df = score_documents(
        corpus.documents(spark, rows),
        F.col("doc_id") >= 10,
        PitmanYor(burn_in=4, samples=6),
    )

    rng = random.Random(1)
    bigrams_by_doc = {
        doc_id: list(pairwise([END_TOKEN, *tokens(text)])) for doc_id, text in rows
    }
    training_bigrams = [
        bigram
        for doc_id in bigrams_by_doc
        if doc_id >= 10
        for bigram in bigrams_by_doc[doc_id]
    ]
    root_sampler = ChineseRestaurantSampler(
        None, rng, len({word for _, word in training_bigrams})
    )
    samplers = defaultdict(lambda: ChineseRestaurantSampler(root_sampler, rng, None))
    probs = Counter()
    for sweep in range(30):
        for context, word in training_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                samplers[context].move(word, delta)
        if sweep >= 10:
            probs.update(
                {
                    bigram: samplers[bigram[0]].chance(bigram[1]) / 20
                    for bigrams in bigrams_by_doc.values()
                    for bigram in bigrams
                }
            )
    expected = {
        doc_id: sum(math.log10(probs[bigram]) for bigram in bigrams)
        for doc_id, bigrams in bigrams_by_doc.items()
    }
    actual = {row.doc_id: row.score for row in scored_df.collect()}
    assert actual == pytest.approx(expected, rel=0.015)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.003)


def test_edge_case_counts_are_exact_regardless_of_partitioning(spark, monkeypatch):
    rows = [
        *((doc_id, corpus.generate_prose(doc_id)) for doc_id in range(20)),
        *(row[:2] for row in corpus.make_edge_case_rows()),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    is_training = F.col("doc_id") % 3 != 0
    scored_df = score_documents(docs_df, is_training)
    actual = scored_df.collect()
    assert_same_rows(
        [row[:6] for row in actual],
        reference_base_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0
        ),
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)
    monkeypatch.setattr(language_model, "POPULAR_ABOVE", 1)
    assert_same_rows(
        score_documents(
            docs_df.repartition(3), is_training, shard_bytes=15_000
        ).collect(),
        actual,
    )
    assert corpus.get_final_plan(scored_df).count("MapInArrow") == 1


def test_relay_routing_does_not_change_scores(spark, monkeypatch):
    rows = [
        *((doc_id, corpus.generate_prose(doc_id)) for doc_id in range(20)),
        *corpus.make_edge_case_rows(),
    ]
    docs_df = corpus.documents(spark, rows).repartition(3)
    is_training = F.col("doc_id") % 3 != 0
    model = PitmanYor(burn_in=1, samples=2)
    direct_df = score_documents(docs_df, is_training, model)
    monkeypatch.setattr(language_model, "RELAY_BELOW_BYTES", 2**20)
    relayed_df = score_documents(docs_df, is_training, model, shard_bytes=20_000)
    assert Counter(relayed_df.collect()) == Counter(direct_df.collect())
    assert "relay" in corpus.get_final_plan(
        relayed_df
    ) and "relay" not in corpus.get_final_plan(direct_df)


def test_relay_routing_sends_100_packets_per_topic_for_10000_shards():
    router = packets.ShardRouter(10_000, relayed=True)
    numbers = np.arange(50_000)
    sent_packets = [
        *router.scatter(numbers % 10_000, number=numbers),
        *router.add_for_all("totals", numbers[:4]),
    ]
    assert set(Counter(topic for _, topic, _ in sent_packets).values()) == {100}


def test_frequent_bigram_is_sent_to_its_shard_once_per_block():
    block = pa.record_batch(
        {"doc_id": range(5000), "text": ["of the"] * 5000, "trained": [True] * 5000}
    )
    steps = language_model._ShardSteps(
        PitmanYor(), packets.ShardRouter(1), block_bytes=10**6
    )
    packet_table = pa.Table.from_batches(
        steps.deal_tokens([block.append_column("serial", block["doc_id"])])
    )
    assert len(packets.Inbox(0, packet_table).numbers("user")) == 3


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    model = PitmanYor(burn_in=0, samples=1)
    (row,) = score_documents(
        corpus.documents(spark, [(1, "a b")]), F.lit(False), model
    ).collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert (
        score_documents(corpus.documents(spark, []), F.lit(True), model).collect() == []
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = jobs.language_model_scores(spark, sample_dir).collect()
    rows = query_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = reference_base_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    assert_same_rows(
        [(row.doc_id, not row.held_out, *row[2:6]) for row in actual], expected
    )
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )
