"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006).

The model uses Chinese restaurant process terminology. Each context word has a restaurant whose customers are the
training tokens that follow it. Each table is labelled with one word, its *dish*, and adds a customer to the *root*
restaurant, the parent shared by all contexts. The root's base distribution is uniform over the vocabulary plus one
unknown word.

Bigrams are hash-partitioned on both words, so even a frequent context such as "the" is spread across the cluster.
Each word has a *home* shard that stores its totals. A Gibbs sweep takes two shuffles: the bigram shards resample the
context restaurants and send their table counts, then the home shards resample the root and return updated totals.
As usual in distributed Gibbs sampling, each dish is conditioned on the other dishes' state from the previous sweep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stayrank.functions.randomness import SEED
from stayrank.llm import packets
from stayrank.llm.arrays import splitmix64, sum_by, split_text_batches
from stayrank.llm.columns import null_to_empty
from stayrank.llm.packets import Inbox, Packet, ShardRouter, send
from stayrank.llm.seating import sample_table_counts

# Log probabilities are summed as integer multiples of this unit, so the result is independent of summation order.
LOG_UNIT = 2.0**-32
BASE_PSEUDOCOUNT = 0.5
SHARD_BYTES = 10 * 2**20
# A bigram found in more than this many of a block's documents is popular: its row indices are not sent to its shard.
POPULAR_ABOVE = 64
# Below this many bytes of text per task and shard, a second shuffle through relays is cheaper than many tiny packets.
RELAY_BELOW_BYTES = 1024

# Topics stored on a block's home shard: document metadata and per-document counts of popular bigrams.
_BLOCK_TOPICS = "block row doc_id lacks_id trained popular_block popular_row popular_ticket popular_times".split()

_SCORES_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
    "score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior shared by all restaurants, and the number of burn-in and sampling sweeps."""

    discount: float = 0.75
    strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = SEED

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0
            and self.samples > 0
        ):
            raise ValueError(
                "Needs a discount between 0 and 1, a positive strength and at least one sample."
            )

    def predict(
        self, dish_customers, dish_tables, total_customers, total_tables, parent_prob
    ):
        """Return a dish's predictive probability, given its probability ``parent_prob`` in the parent restaurant."""
        discounted_count = dish_customers - self.discount * dish_tables
        return (discounted_count + self.opening(total_tables) * parent_prob) / (
            self.strength + total_customers
        )

    def opening(self, num_tables):
        """Return the unnormalised weight of a new table in a restaurant with ``num_tables`` tables."""
        return self.strength + self.discount * num_tables


def score_documents(
    documents: DataFrame,
    train_on: Column,
    model: PitmanYor = PitmanYor(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the documents where ``train_on`` is true, then score all documents.

    Tokens are the ASCII-lowercased words followed by an end token. Returns one row per input row: ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (corpus-wide total),
    ``base_score`` (log10 probability under an add-half unigram baseline), ``score`` (log10 probability under the
    model, with each token's probability averaged over the Gibbs samples) and ``perplexity``.

    Null text is treated as empty and yields only the end token. A null ``train_on`` is treated as false, a null
    ``doc_id`` is preserved, duplicate rows each count, and other columns are ignored. With no training rows, every
    token is the unknown word and has probability 1. Apart from rounding, the result is independent of partitioning.

    Each task processes about ``shard_bytes`` of text and needs roughly 30 times that in memory. Set it as high as
    executor memory allows: once the shard count exceeds ``shard_bytes / 1024``, every exchange takes two shuffles,
    although the result is unchanged.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        train_on.eqNullSafe(True).alias("trained"),
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + F.lit(1).cast("bigint"))).first()[0]
        or 0
    )
    num_shards = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    router = ShardRouter(
        num_shards, relayed=shard_bytes < num_shards * RELAY_BELOW_BYTES
    )
    steps = _ShardSteps(model, router, shard_bytes)

    # Sort first so that a retried task produces the same blocks with the same IDs.
    indexed_df = texts_df.sortWithinPartitions(*texts_df.columns).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    tokens = router.deliver(indexed_df.mapInArrow(steps.deal_tokens, packets.SCHEMA))
    counts = router.exchange(
        steps.count_words, router.exchange(steps.count_pairs, tokens)
    )
    state = router.exchange(partial(steps.seat_root, 0), counts)
    for sweep in range(1, steps.sweeps + 1):
        state = router.exchange(partial(steps.seat_contexts, sweep), state, counts)
        state = router.exchange(partial(steps.seat_root, sweep), state, counts)
    partial_sums = router.exchange(steps.score_tokens, state, tokens)
    scores_df = packets.apply_per_shard(
        _merge_block_sums, _SCORES_SCHEMA, partial_sums, None
    )
    return scores_df.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def _hash_pairs(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return splitmix64(context) ^ word


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each token, and the token count of each text.

    The end token is the empty string. It also serves as the context of a text's first token.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.binary_join_element_wise(
        encoded.dictionary.cast(pa.binary()), b"", packets.WORD_TERMINATOR
    )
    return (
        words.cast(pa.large_binary()),
        encoded.indices.to_numpy(),
        pc.list_value_length(tokens).to_numpy(),
    )


class _Bigrams:
    """A shard's distinct bigrams. Words are sorted by home shard to match the order in which responses arrive."""

    def __init__(self, inbox: Inbox, router: ShardRouter):
        encoded = inbox.words("context", "word").dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        home_shards = router.home_of(hashes)
        order = np.argsort(home_shards, kind="stable")
        self.words = encoded.dictionary.take(order)
        self.hashes = hashes[order]
        self.homes = home_shards[order]
        context, word = np.argsort(order)[encoded.indices.to_numpy()].reshape(2, -1)
        pair_keys, self.of_entry = np.unique(
            context * len(order) + word, return_inverse=True
        )
        self.context, self.word = np.divmod(pair_keys, max(len(order), 1))
        self.customers = sum_by(
            self.of_entry, inbox.numbers("trained_occurrences"), len(pair_keys)
        )
        # A single customer always occupies one table, so only bigrams seen more than once need resampling.
        self.sampled = np.flatnonzero(self.customers > 1)


@dataclass(frozen=True)
class _ShardSteps:
    """Per-shard steps that run between shuffles. Table counts are encoded as *extra* tables beyond one per dish."""

    model: PitmanYor
    shards: ShardRouter
    block_bytes: int

    @property
    def sweeps(self) -> int:
        return self.model.burn_in + self.model.samples

    def deal_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, self.block_bytes):
            block_id = block["serial"][0].as_py()
            yield from packets.packets_to_table(
                self._deal_block(block, block_id), sender=block_id
            ).to_batches()

    def _deal_block(self, block: pa.RecordBatch, name: int) -> Iterator[Packet]:
        """Send each distinct bigram in the block to its shard, with postings of row (``user``) and count (``times``).

        For a bigram such as "of the", that would send one shard a posting for most documents in the corpus. To avoid
        this skew, a popular bigram gets a single placeholder row (``popular_ticket``), indexed after the real rows.
        The block's home shard later applies the placeholder's score to the rows that contain the bigram.
        """
        words, tokens, lengths = _tokenise(block["text"])
        pair_keys, pair_ids = np.unique(
            np.roll(tokens, 1).astype(np.int64) * len(words) + tokens,
            return_inverse=True,
        )
        postings, counts = np.unique(
            pair_ids * len(block) + np.repeat(np.arange(len(block)), lengths),
            return_counts=True,
        )
        pair_ids, rows = np.divmod(postings, len(block))
        context, word = np.divmod(pair_keys, len(words))
        hashes = _hash_words(words)
        is_train = block["trained"].to_numpy(zero_copy_only=False)
        shard_ids = self.shards.home_of(_hash_pairs(hashes[context], hashes[word]))
        is_popular = np.bincount(pair_ids) > POPULAR_ABOVE
        deferred = is_popular[pair_ids]
        row_ids = np.where(
            deferred, (len(block) - 1 + np.cumsum(is_popular))[pair_ids], rows
        )
        emit = ~deferred | (np.diff(pair_ids, prepend=-1) > 0)
        yield from self.shards.scatter(
            shard_ids,
            context=words.take(context),
            word=words.take(word),
            trained_occurrences=sum_by(
                pair_ids, counts * is_train[rows], len(pair_keys)
            ),
            users=np.bincount(pair_ids[emit]),
        )
        yield from self.shards.scatter(
            shard_ids[pair_ids[emit]],
            user=row_ids[emit],
            times=np.where(deferred, 1, counts)[emit],
        )
        yield from send(
            int(self.shards.home_of(np.array([name]))[0]),
            block=np.full(len(block), name),
            row=np.arange(len(block)),
            doc_id=block["doc_id"].fill_null(0).to_numpy(),
            lacks_id=block["doc_id"].is_null().to_numpy(zero_copy_only=False),
            trained=is_train,
            popular_block=np.full(deferred.sum(), name),
            popular_row=rows[deferred],
            popular_ticket=row_ids[deferred],
            popular_times=counts[deferred],
        )

    def count_pairs(self, inbox: Inbox) -> Iterator[Packet]:
        """Initialise the state of the bigrams to resample, and send each word's partial counts to its home shard."""
        pairs = _Bigrams(inbox, self.shards)
        context = pairs.context[pairs.sampled]
        word = pairs.word[pairs.sampled]
        num_words = len(pairs.words)
        is_observed = pairs.customers > 0
        is_tracked = np.zeros(num_words, bool)
        is_tracked[context] = is_tracked[word] = True
        tracked_index = np.cumsum(is_tracked) - 1
        yield from send(
            inbox.shard,
            dish_context=tracked_index[context],
            dish_word=tracked_index[word],
            dish_customers=pairs.customers[pairs.sampled],
            dish_key=_hash_pairs(pairs.hashes[context], pairs.hashes[word]) >> 40,
            watched_home=pairs.homes[is_tracked],
        )
        yield from self.shards.scatter(
            pairs.homes,
            watched=is_tracked,
            word=pairs.words,
            count=sum_by(pairs.word, pairs.customers, num_words),
            contexts=sum_by(pairs.word, is_observed, num_words),
            followers=sum_by(pairs.context, is_observed, num_words),
        )

    def count_words(self, inbox: Inbox) -> Iterator[Packet]:
        """Aggregate the partial counts by word. Later steps identify words by index only."""
        encoded = inbox.words("word").dictionary_encode()
        word = encoded.indices.to_numpy()
        num_words = len(encoded.dictionary)
        senders = np.repeat(*inbox.senders("watched"))
        is_tracked = inbox.numbers("watched") > 0
        yield from inbox.keep(
            "dish_context", "dish_word", "dish_customers", "dish_key", "watched_home"
        )
        yield from send(
            inbox.shard,
            **{
                topic: sum_by(word, inbox.numbers(topic), num_words)
                for topic in ("count", "contexts", "followers")
            },
            word_key=_hash_words(encoded.dictionary) >> 40,
            asked_word=word,
            asker=senders,
            watched_word=word[is_tracked],
            watcher=senders[is_tracked],
        )

    def seat_contexts(self, sweep: int, inbox: Inbox) -> Iterator[Packet]:
        """Resample the table counts of the context restaurants and send them to the words' home shards."""
        totals = inbox.numbers("totals").reshape(-1, 4).sum(axis=0)
        _, vocab_size, total_customers, total_tables = totals
        context, word, customers = (
            inbox.numbers(f"dish_{name}") for name in ("context", "word", "customers")
        )
        prev_tables = 1 + (inbox.numbers("dish_extra") if sweep > 1 else 0)
        other_tables = inbox.numbers("context_tables")[context] - prev_tables
        other_customers = inbox.numbers("root_customers")[word] - prev_tables
        other_total = np.broadcast_to(total_customers - prev_tables, len(word))
        root_tables = inbox.numbers("root_tables")[word]

        def new_table_weight(dish: np.ndarray, tables: np.ndarray) -> np.ndarray:
            word_customers = other_customers[dish] + tables
            word_tables = np.minimum(root_tables[dish], word_customers)
            parent_prob = self.model.predict(
                word_customers,
                word_tables,
                other_total[dish] + tables,
                total_tables,
                1 / (vocab_size + 1),
            )
            return self.model.opening(other_tables[dish] + tables) * parent_prob

        uniforms = self._chances(inbox.numbers("dish_key"), f"contexts {sweep}")
        extra_tables = (
            sample_table_counts(
                customers, self.model.discount, new_table_weight, uniforms
            )
            - 1
        )
        home_shards = inbox.numbers("watched_home")
        by_word = sum_by(word, extra_tables, len(home_shards))
        by_context = sum_by(context, extra_tables, len(home_shards))
        yield from self.shards.scatter(
            home_shards, as_word=by_word, as_context=by_context
        )
        yield from send(inbox.shard, dish_extra=extra_tables, earlier_totals=totals)
        if sweep > self.model.burn_in:
            prev_sum = (
                inbox.numbers("dish_extra_sum") if sweep > self.model.burn_in + 1 else 0
            )
            yield from send(inbox.shard, dish_extra_sum=prev_sum + extra_tables)
        yield from inbox.keep("own_root_tables", *self._sample_topics(sweep - 1))

    def seat_root(self, sweep: int, inbox: Inbox) -> Iterator[Packet]:
        """Resample the root, whose customers are the context tables. Sweep 0 initialises one table per dish."""
        counts, customers, context_tables = (
            inbox.numbers(topic) for topic in ("count", "contexts", "followers")
        )
        tracked_words = inbox.numbers("watched_word")
        tables = np.minimum(counts, 1)
        if sweep:
            customers += sum_by(tracked_words, inbox.numbers("as_word"), len(counts))
            context_tables += sum_by(
                tracked_words, inbox.numbers("as_context"), len(counts)
            )
            _, vocab_size, _, total_tables = inbox.numbers("earlier_totals")
            sampled_words = np.flatnonzero(customers > 1)
            other_tables = (
                total_tables - inbox.numbers("own_root_tables")[sampled_words]
            )
            tables[sampled_words] = sample_table_counts(
                customers[sampled_words],
                self.model.discount,
                lambda dish, dish_tables: self.model.opening(
                    other_tables[dish] + dish_tables
                )
                / (vocab_size + 1),
                self._chances(
                    inbox.numbers("word_key")[sampled_words], f"root {sweep}"
                ),
            )
        totals = np.array(
            [counts.sum(), np.count_nonzero(counts), customers.sum(), tables.sum()]
        )

        samples = {
            topic: inbox.numbers(topic) for topic in self._sample_topics(sweep - 1)
        }
        if sweep > self.model.burn_in:
            # Store deltas from the word count: they are usually small, so they pack better than the raw values.
            sample = totals, counts - customers, tables, counts - context_tables
            samples.update(zip(_topics_of_sample(sweep), sample))
        yield from inbox.keep("dish_extra_sum")
        if sweep == self.sweeps:
            yield from self._answer(inbox, samples | {"count": counts})
            return
        yield from inbox.keep("dish_extra")
        yield from send(inbox.shard, own_root_tables=tables, **samples)
        yield from self.shards.add_for_all("totals", totals)
        yield from self.shards.scatter(
            inbox.numbers("watcher"),
            root_customers=customers[tracked_words],
            root_tables=tables[tracked_words],
            context_tables=context_tables[tracked_words],
        )

    def _answer(self, inbox: Inbox, topics: dict[str, np.ndarray]) -> Iterator[Packet]:
        """Broadcast the sampled totals, and send each shard the sampled statistics for the words it reported."""
        requesters = inbox.numbers("asker")
        word = inbox.numbers("asked_word")
        for topic in [topic for topic in topics if topic.startswith("totals")]:
            yield from self.shards.add_for_all(topic, topics.pop(topic))
        yield from self.shards.scatter(
            requesters, **{topic: values[word] for topic, values in topics.items()}
        )

    def score_tokens(self, inbox: Inbox) -> Iterator[Packet]:
        """Average each bigram's probability over the samples, and sum the log probabilities by document."""
        pairs = _Bigrams(inbox, self.shards)
        counts = inbox.numbers("count")
        # The predictive probability is linear in the dish's table count, so the mean can replace per-sample values.
        mean_tables = np.minimum(pairs.customers, 1.0)
        mean_tables[pairs.sampled] += (
            inbox.numbers("dish_extra_sum") / self.model.samples
        )
        prob_sum = np.zeros(len(mean_tables))
        for sweep in range(self.model.burn_in + 1, self.sweeps + 1):
            totals, root_delta, root_tables, context_delta = map(
                inbox.numbers, _topics_of_sample(sweep)
            )
            train_tokens, vocab_size, total_customers, total_tables = totals.reshape(
                -1, 4
            ).sum(axis=0)
            parent_prob = self.model.predict(
                counts - root_delta,
                root_tables,
                total_customers,
                total_tables,
                1 / (vocab_size + 1),
            )
            tables = (counts - context_delta)[pairs.context]
            prob_sum += self.model.predict(
                pairs.customers,
                mean_tables,
                counts[pairs.context],
                tables,
                parent_prob[pairs.word],
            )
        base_prob = (counts + BASE_PSEUDOCOUNT) / (
            train_tokens + BASE_PSEUDOCOUNT * (vocab_size + 1)
        )

        pair_ids = np.repeat(pairs.of_entry, inbox.numbers("users"))
        occurrences = inbox.numbers("times")
        row_ids = inbox.numbers("user")
        block_ids, sizes = inbox.senders("user")
        stride = row_ids.max(initial=0) + 1
        row_keys, inverse = np.unique(
            np.repeat(np.arange(len(block_ids)) * stride, sizes) + row_ids,
            return_inverse=True,
        )

        def sum_by_row(pair_values: np.ndarray) -> np.ndarray:
            return sum_by(
                inverse,
                pair_values.astype(np.int64)[pair_ids] * occurrences,
                len(row_keys),
            )

        yield from self.shards.scatter(
            self.shards.home_of(block_ids)[row_keys // stride],
            scored_block=block_ids[row_keys // stride],
            scored_user=row_keys % stride,
            tokens=sum_by(inverse, occurrences, len(row_keys)),
            unknown=sum_by_row(counts[pairs.word] == 0),
            base_score=sum_by_row(np.rint(-np.log10(base_prob) / LOG_UNIT)[pairs.word]),
            score=sum_by_row(
                np.rint(-np.log10(prob_sum / self.model.samples) / LOG_UNIT)
            ),
        )
        block_metadata = {topic: inbox.numbers(topic) for topic in _BLOCK_TOPICS}
        yield from send(
            inbox.shard, train_tokens=np.array([train_tokens]), **block_metadata
        )

    def _sample_topics(self, last_sweep: int) -> list[str]:
        return [
            topic
            for sweep in range(self.model.burn_in + 1, last_sweep + 1)
            for topic in _topics_of_sample(sweep)
        ]

    def _chances(self, keys: np.ndarray, namespace: str) -> np.ndarray:
        """Return a uniform value in [0, 1) for each key, deterministic across shards and retries."""
        salt = np.uint64(xxh64_intdigest(f"{namespace}:{self.model.seed}".encode()))
        return (splitmix64(keys.astype(np.uint64) ^ salt) >> np.uint64(11)) / 2.0**53


def _topics_of_sample(sweep: int) -> list[str]:
    return [
        f"{name} {sweep}"
        for name in ("totals", "root_lack", "root_tables", "context_lack")
    ]


def _merge_block_sums(inbox: Inbox) -> pa.Table:
    """Merge the partial sums for this shard's blocks, adding the contribution of each row's popular bigrams."""
    block_ids = np.unique(inbox.numbers("block"))
    stride = inbox.numbers("scored_user").max(initial=0) + 1

    def flat_index(block: str, row: str) -> np.ndarray:
        return np.searchsorted(
            block_ids, inbox.numbers(block)
        ) * stride + inbox.numbers(row)

    doc_rows = flat_index("block", "row")
    scored_rows = flat_index("scored_block", "scored_user")
    popular_rows = flat_index("popular_block", "popular_row")
    placeholders = flat_index("popular_block", "popular_ticket")

    def sum_by_document(topic: str) -> np.ndarray:
        sums = sum_by(scored_rows, inbox.numbers(topic), len(block_ids) * stride)
        return (
            sums
            + sum_by(
                popular_rows,
                sums[placeholders] * inbox.numbers("popular_times"),
                len(sums),
            )
        )[doc_rows]

    num_tokens, num_unknown, base_score, score = map(
        sum_by_document, ("tokens", "unknown", "base_score", "score")
    )
    return pa.table(
        {
            "doc_id": pa.array(
                inbox.numbers("doc_id"), mask=inbox.numbers("lacks_id") > 0
            ),
            "trained": inbox.numbers("trained") > 0,
            "n_tokens": num_tokens,
            "n_known": num_tokens - num_unknown,
            "train_tokens": np.repeat(inbox.numbers("train_tokens"), len(doc_rows)),
            "base_score": -base_score * LOG_UNIT,
            "score": -score * LOG_UNIT,
        }
    )
