"""Distributed training and scoring for a Katz backoff language model stored in partitioned tables.

N-grams are sharded by the last word of their context, so one shard holds every order that a token
can back off to. A word too frequent for one shard is split across several by the word that follows
it, and Spark aggregates the contexts those shards have in common. No n-grams are pruned.

Scoring routes each token to its shard, and the task reads that table partition directly. The model
tables are never shuffled, and any number of tasks can serve a hot shard.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, pmod, posexplode, when, xxhash64

from fuelstats.llm import arrays, backoff
from fuelstats.llm.arrays import Batches
from fuelstats.llm.backoff import NgramLevel, ContextMasses, Unigrams, BackoffWeights
from fuelstats.llm.frames import (
    freeing_shuffles,
    scratch_folder,
    get_shuffle_partitions,
    select_texts,
)
from fuelstats.llm.parcels import PARCEL_SCHEMA, pack_records, unpack_records
from fuelstats.llm.storage import open_storage, resolve_uri
from fuelstats.llm.vocabulary import END_TOKEN, count_words, encode, id_type
from fuelstats.operators.joins import join_lookup, union_by_name
from fuelstats.operators.tally import total
from fuelstats.sources.filesystem import join
from fuelstats.sources.literal import literal_table
from fuelstats.workspace import checkpoint

# Model table schemas. ``length`` is the context length; see ``backoff`` for the array columns.
_TABLE_SCHEMAS = {
    "settings": "order int, shard_tokens bigint, broadcast_words bigint",
    "vocabulary": "word bigint, count bigint, id bigint",
    "ngrams": "length bigint, contexts array<bigint>, ngrams array<bigint>, counts array<bigint>, "
    "kinds array<bigint>, shard bigint",
    "weights": "length bigint, totals array<double>, backoffs array<double>, shard bigint",
}

_PARTIAL_SCORE = np.dtype([("doc_id", "<i8"), ("score", "<f8")])
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class KatzSettings:
    """The n-gram ``order`` and two performance settings that do not affect scores."""

    order: int = 3
    shard_tokens: int = 1_000_000
    broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("A backoff model needs an order of at least 2")


@dataclass(frozen=True)
class KatzModel:
    """A lightweight handle to a stored model: its location and the metadata every task needs."""

    folder: str
    uri: str
    settings: KatzSettings
    unigrams: Unigrams
    end_id: int

    @property
    def radix(self) -> int:
        """The largest word id plus one."""
        return self.unigrams.size + 1

    @cached_property
    def first_shards(self) -> np.ndarray:
        """The shard offsets of each split word. Shards for all other words come after these."""
        capacity = self.settings.shard_tokens
        num_split_words = self.unigrams.first_ids[
            np.argmax(self.unigrams.counts <= capacity)
        ]
        return arrays.sizes_to_bounds(
            -(-self.unigrams.count(np.arange(num_split_words)) // capacity)
        )

    @property
    def split_shards(self) -> range:
        """The shards that each hold a subset of one frequent word's n-grams."""
        return range(self.first_shards[-1])

    @property
    def whole_shards(self) -> range:
        """The shards that hold the n-grams of unsplit words."""
        start = self.split_shards.stop
        return range(
            start, start + 1 + self.unigrams.total // self.settings.shard_tokens
        )

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram."""
        prev_words = ngrams[:, 1].astype(np.int64)
        whole_shards = self.whole_shards
        shards = whole_shards.start + prev_words % len(whole_shards)
        split_idx = np.flatnonzero(prev_words < len(self.first_shards) - 1)
        num_splits = np.diff(self.first_shards)[prev_words[split_idx]]
        shards[split_idx] = (
            self.first_shards[prev_words[split_idx]] + ngrams[split_idx, 0] % num_splits
        )
        return shards

    def record_type(self, value_field: str) -> np.dtype:
        """Return a structured dtype with an ``ngram`` field and an int64 ``value_field``."""
        id_dtype = id_type(self.unigrams.size)
        return np.dtype(
            [("ngram", id_dtype, self.settings.order), (value_field, "<i8")]
        )

    def read_shard(self, table: str, shard: int, level_cls: type) -> list:
        """Read a table partition as one ``level_cls`` per context length, or ``[]`` if empty."""
        fs, path = open_storage(f"{self.uri}/{table}/shard={shard}")
        try:
            columns = ["length", *level_cls._fields]
            partition = pq.read_table(
                path, columns=columns, filesystem=fs, use_threads=False
            )
        except FileNotFoundError:
            if not fs.get_file_info(f"{path.rpartition('/')[0]}/_SUCCESS").is_file:
                raise
            return []
        return [
            level_cls(
                *(partition[name][row].values.to_numpy() for name in level_cls._fields)
            )
            for row in np.argsort(partition["length"].to_numpy())
        ]


def fit(
    docs: DataFrame, folder: str, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Train on all rows, including duplicates, and save the model to a new, shared ``folder``.

    Tokenization follows ``vocabulary.count_words``, and the context before a text's first word is
    padded with end tokens. With empty input, the model has only the unknown word, at probability 1.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    with freeing_shuffles(spark):
        _write(
            literal_table(spark, [astuple(settings)], _TABLE_SCHEMAS["settings"]),
            folder,
            "settings",
        )
        _write(count_words(texts), folder, "vocabulary")
        model = load(spark, folder)
        with scratch_folder(spark, "tokens") as tokens_folder:
            _write(
                _count_ngrams(_encode_texts(texts, model, tokens_folder), model),
                folder,
                "ngrams",
                "shard",
            )
        _write(_compute_weights(spark, model), folder, "weights", "shard")
    return model


def load(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that ``fit`` saved to ``folder``."""
    vocab = _read_table(spark, folder, "vocabulary")
    end_id = F.max(when(col("word") == END_TOKEN, col("id")).otherwise(0))
    count_histogram = vocab.groupBy("count").agg(F.count("*"), end_id).collect()
    counts, sizes, end_ids = (
        np.array(sorted(count_histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    return KatzModel(
        folder,
        resolve_uri(spark, folder),
        KatzSettings(*_read_table(spark, folder, "settings").first()),
        Unigrams(arrays.sizes_to_bounds(sizes), np.append(counts, 0)),
        int(end_ids.sum()),
    )


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the log10 probability of the text, with all out-of-vocabulary words mapped to one
    unknown word. ``base_score`` is the same measure under an add-one smoothed unigram baseline.
    An empty text consists of just the end token. Rows that share an id, including duplicates,
    are scored as one document, and all their tokens count.
    """
    spark = docs.sparkSession
    with freeing_shuffles(spark), scratch_folder(spark, "scores") as scores_folder:
        with scratch_folder(spark, "tokens") as tokens_folder:
            encoded = _encode_texts(select_texts(docs), model, tokens_folder)
            unigram_scores = encoded.mapInArrow(
                partial(_score_unigrams, unigrams=model.unigrams),
                "doc_id bigint, n_tokens bigint, n_known bigint, base_score double",
            )
            unigram_scores = checkpoint(unigram_scores)
            (num_tokens,) = unigram_scores.agg(total("n_tokens")).first()
            score_partition = partial(
                _score_shards,
                model=model,
                factors=_compute_discounts(spark, model),
                doc_shards=1 + num_tokens // model.settings.shard_tokens,
            )
            shard_results = (
                encoded.mapInArrow(
                    partial(_emit_ngram_lookups, model=model), PARCEL_SCHEMA
                )
                .hint("rebalance", "shard")
                .sortWithinPartitions("shard")
                .mapInArrow(score_partition, f"{PARCEL_SCHEMA}, owed_length bigint")
            )
            shard_results = _write(shard_results, scores_folder, "answers")
        partial_scores = shard_results.filter("owed_length = 0").groupBy("shard")
        score_components = union_by_name(
            [
                unigram_scores,
                partial_scores.applyInArrow(
                    _add_partial_scores, "doc_id bigint, score double"
                ),
                _compute_cross_shard_backoffs(
                    shard_results.filter("owed_length > 0"), model
                ),
            ]
        )
        sum_exprs = (F.sum(name).alias(name) for name in score_components.columns[1:])
        return checkpoint(score_components.groupBy("doc_id").agg(*sum_exprs))


def _write(
    df: DataFrame, folder: str, table: str, partition_by: str | None = None
) -> DataFrame:
    path = join(folder, table)
    writer = df.write.option("parquet.writer.version", "v2")
    writer.parquet(
        path, mode="errorifexists", partitionBy=partition_by, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[table]).parquet(join(folder, table))


def _encode_texts(texts: DataFrame, model: KatzModel, tokens_folder: str) -> DataFrame:
    vocab = _read_table(texts.sparkSession, model.folder, "vocabulary")
    encoded = encode(texts, vocab, model.unigrams.size, model.settings.broadcast_words)
    return _write(encoded, tokens_folder, "ids")


def _create_shard_range(spark: SparkSession, shards: range) -> DataFrame:
    num_partitions = max(min(len(shards), get_shuffle_partitions(spark)), 1)
    return spark.range(shards.start, shards.stop, numPartitions=num_partitions).toDF(
        "shard"
    )


def _load_levels(
    batches: Batches, model: KatzModel
) -> Iterator[tuple[int, list[NgramLevel]]]:
    for shard in (shard for batch in batches for shard in batch["shard"].to_pylist()):
        if levels := model.read_shard("ngrams", shard, NgramLevel):
            yield shard, levels


def _levels_to_batches(shard: int, levels: list[dict[str, np.ndarray]]) -> Batches:
    for length, columns in enumerate(levels, start=1):
        list_columns = {
            name: arrays.matrix_to_list_array(values[None])
            for name, values in columns.items()
        }
        yield pa.record_batch({"length": [length], **list_columns, "shard": [shard]})


def _extract_ngrams(
    batches: Batches, model: KatzModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of the n-gram ending at each token and the corresponding document id."""
    for batch in arrays.slice_batches(batches, "ids", _CHUNK_BYTES):
        ids, bounds = arrays.from_binary(batch["ids"], id_type(model.unigrams.size))
        columns = [ids]
        for _ in range(1, model.settings.order):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][bounds[:-1]] = model.end_id
        yield np.column_stack(columns), np.repeat(
            batch["doc_id"].to_numpy(), np.diff(bounds)
        )


def _pack_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray, model: KatzModel
) -> pa.RecordBatch:
    """Sum the counts of identical n-grams and pack the records by shard."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = arrays.mix64(hashes + column.astype(np.uint64))
    sort_idx = np.argsort(hashes)
    ngrams = ngrams.take(sort_idx, axis=0)
    run_bounds = arrays.find_run_bounds(*ngrams.T)
    records = np.empty(len(run_bounds) - 1, model.record_type("count"))
    records["ngram"] = ngrams.take(run_bounds[:-1], axis=0)
    records["count"] = arrays.sum_lists(counts[sort_idx], run_bounds)
    return pack_records(records, model.shard_of(records["ngram"]))


def _count_ngrams(encoded: DataFrame, model: KatzModel) -> DataFrame:
    """Build the ``ngrams`` table. Split shards are salted first, as a hot bigram can fill one."""
    record_dtype = model.record_type("count")

    def emit_partial_counts(batches: Batches, split: bool) -> Batches:
        for ngrams, _ in _extract_ngrams(batches, model):
            ngrams = ngrams.compress(
                (ngrams[:, 1] < len(model.first_shards) - 1) == split, axis=0
            )
            yield _pack_ngram_counts(ngrams, np.ones(len(ngrams), np.int64), model)

    def accumulate_records(batches: Batches) -> np.ndarray:
        chunks = []
        max_buffered = 2 * model.settings.shard_tokens
        for batch in arrays.slice_batches(batches, "parcel"):
            chunks.append(unpack_records(batch["parcel"], record_dtype))
            if sum(map(len, chunks)) > max_buffered:
                buffered = np.concatenate(chunks)
                chunks = [
                    unpack_records(
                        _pack_ngram_counts(buffered["ngram"], buffered["count"], model)[
                            "parcel"
                        ],
                        record_dtype,
                    )
                ]
                max_buffered = max(max_buffered, 2 * len(chunks[0]))
        return np.concatenate(chunks)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = accumulate_records(batches)
        yield _pack_ngram_counts(records["ngram"], records["count"], model)

    def build_shard_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = accumulate_records(batches)
        levels = backoff.build_levels(records["ngram"], records["count"], model.radix)
        columns = [
            {**level._asdict(), "kinds": backoff.compute_count_of_counts(level.counts)}
            for level in levels
        ]
        yield from _levels_to_batches(model.shard_of(records["ngram"][:1])[0], columns)

    num_salts = int(get_shuffle_partitions(encoded.sparkSession) ** 0.5)
    split_shard_counts = (
        encoded.mapInArrow(partial(emit_partial_counts, split=True), PARCEL_SCHEMA)
        .withColumn("salt", pmod(xxhash64("parcel"), lit(num_salts)))
        .groupBy("shard", "salt")
        .applyInArrow(merge_counts, PARCEL_SCHEMA)
    )
    parcels = encoded.mapInArrow(
        partial(emit_partial_counts, split=False), PARCEL_SCHEMA
    ).union(split_shard_counts)
    return parcels.groupBy("shard").applyInArrow(
        build_shard_levels, _TABLE_SCHEMAS["ngrams"]
    )


def _compute_discounts(spark: SparkSession, model: KatzModel) -> np.ndarray:
    """Compute Good-Turing discount factors per context length from the counts of all shards."""
    count_of_counts = np.zeros(
        (model.settings.order - 1, backoff.MAX_DISCOUNTED_COUNT + 2), np.int64
    )
    histograms = _read_table(spark, model.folder, "ngrams").select(
        "length", posexplode("kinds")
    )
    for length, count, num_ngrams in (
        histograms.groupBy("length", "pos").sum("col").collect()
    ):
        count_of_counts[length - 1, count] = num_ngrams
    return np.array(
        [backoff.compute_good_turing_factors(row) for row in count_of_counts]
    )


def _compute_weights(spark: SparkSession, model: KatzModel) -> DataFrame:
    """Build the ``weights`` table. A split word's context has one row per shard in the window."""
    factors = _compute_discounts(spark, model)

    def build_weight_batches(
        shard: int, levels: list[NgramLevel], masses: list[ContextMasses]
    ) -> Batches:
        weights = backoff.compute_backoff_weights(levels, masses, model.radix)
        return _levels_to_batches(shard, [level._asdict() for level in weights])

    def compute_whole_shard_weights(batches: Batches) -> Batches:
        for shard, levels in _load_levels(batches, model):
            masses = backoff.sum_masses(levels, model.unigrams, factors)
            yield from build_weight_batches(shard, levels, masses)

    def emit_partial_masses(batches: Batches) -> Batches:
        for shard, levels in _load_levels(batches, model):
            masses = backoff.sum_masses(levels, model.unigrams, factors)
            for contexts, mass in zip(
                backoff.decode_contexts(levels, model.radix), masses, strict=True
            ):
                yield pa.record_batch(
                    {
                        "shard": np.full(len(contexts), shard),
                        "place": (contexts.shape[1] << 32) + np.arange(len(contexts)),
                        "context": arrays.row_cells(contexts),
                        **mass._asdict(),
                    }
                )

    def compute_split_shard_weights(mass_table: pa.Table) -> pa.Table:
        shard, mass_table = mass_table["shard"][0].as_py(), mass_table.sort_by("place")
        levels = model.read_shard("ngrams", shard, NgramLevel)
        masses = [
            ContextMasses(
                *(
                    mass_table[name][start:end].to_numpy()
                    for name in ContextMasses._fields
                )
            )
            for start, end in pairwise(
                arrays.sizes_to_bounds([len(level.contexts) for level in levels])
            )
        ]
        return pa.Table.from_batches(build_weight_batches(shard, levels, masses))

    sum_exprs = (
        F.sum(name).over(Window.partitionBy("context")).alias(name)
        for name in ContextMasses._fields
    )
    schema = "shard bigint, place bigint, context binary, total double, freed double, lower double"
    split_shard_weights = (
        _create_shard_range(spark, model.split_shards)
        .mapInArrow(emit_partial_masses, schema)
        .select("shard", "place", *sum_exprs)
        .groupBy("shard")
        .applyInArrow(compute_split_shard_weights, _TABLE_SCHEMAS["weights"])
    )
    whole_shards = _create_shard_range(spark, model.whole_shards)
    return whole_shards.mapInArrow(
        compute_whole_shard_weights, _TABLE_SCHEMAS["weights"]
    ).union(split_shard_weights)


def _score_unigrams(batches: Batches, unigrams: Unigrams) -> Batches:
    for batch in arrays.slice_batches(batches, "ids", _CHUNK_BYTES):
        ids, bounds = arrays.from_binary(batch["ids"], id_type(unigrams.size))
        counts = unigrams.count(ids)
        log_probs = np.log10((counts + 1) / (unigrams.total + unigrams.size + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "n_known": arrays.sum_lists(counts > 0, bounds),
                "base_score": arrays.sum_lists(log_probs, bounds),
            }
        )


def _emit_ngram_lookups(batches: Batches, model: KatzModel) -> Batches:
    for ngrams, doc_ids in _extract_ngrams(batches, model):
        records = np.empty(len(ngrams), model.record_type("doc_id"))
        records["ngram"], records["doc_id"] = ngrams, doc_ids
        yield pack_records(records, model.shard_of(ngrams))


def _score_shards(
    batches: Batches, model: KatzModel, factors: np.ndarray, doc_shards: int
) -> Batches:
    """Yield each document's partial log10 probability per model shard, packed by ``doc_id`` hash.

    A context missing from one split shard may exist in another, in which case its backoff weight
    must still be applied. These tokens are also emitted, with ``owed_length`` set to the context
    length instead of 0.
    """

    def pack_by_document(records: np.ndarray, owed_length: int) -> pa.RecordBatch:
        parcels = pack_records(records, arrays.mix64(records["doc_id"]) % doc_shards)
        return parcels.append_column(
            "owed_length", pa.repeat(owed_length, parcels.num_rows)
        )

    runs = (
        batch.slice(start, end - start)
        for batch in arrays.slice_batches(batches, "parcel", _CHUNK_BYTES)
        for start, end in pairwise(arrays.find_run_bounds(batch["shard"].to_numpy()))
    )
    for shard, chunks in groupby(runs, key=lambda run: run["shard"][0].as_py()):
        levels = model.read_shard("ngrams", shard, NgramLevel)
        weights = model.read_shard("weights", shard, BackoffWeights)
        for chunk in chunks:
            tokens = unpack_records(chunk["parcel"], model.record_type("doc_id"))
            ngrams = tokens["ngram"]
            doc_ids = tokens["doc_id"]
            probs, matched_lengths, _ = backoff.compute_probabilities(
                ngrams, levels, weights, model.unigrams, factors
            )
            doc_bounds = arrays.find_run_bounds(doc_ids)
            scores = [
                doc_ids[doc_bounds[:-1]],
                arrays.sum_lists(np.log10(probs), doc_bounds),
            ]
            yield pack_by_document(np.rec.fromarrays(scores, _PARTIAL_SCORE), 0)
            for length in range(
                1, model.settings.order if shard in model.split_shards else 0
            ):
                yield pack_by_document(tokens[matched_lengths < length], length)


def _add_partial_scores(parcels: pa.Table) -> pa.Table:
    partial_scores = unpack_records(parcels["parcel"], _PARTIAL_SCORE)
    doc_ids, doc_idx = np.unique(partial_scores["doc_id"], return_inverse=True)
    return pa.table(
        {"doc_id": doc_ids, "score": np.bincount(doc_idx, partial_scores["score"])}
    )


def _compute_cross_shard_backoffs(parcels: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (log10 backoff weight) for pending contexts in the model."""

    def unpack_pending_contexts(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, "parcel"):
            for length in range(1, model.settings.order):
                matching_parcels = batch["parcel"].filter(
                    batch["owed_length"].to_numpy() == length
                )
                tokens = unpack_records(matching_parcels, model.record_type("doc_id"))
                contexts = arrays.row_cells(
                    tokens["ngram"][:, 1 : length + 1].astype(np.int64)
                )
                yield pa.record_batch({"doc_id": tokens["doc_id"], "context": contexts})

    def read_backoff_weights(batches: Batches) -> Batches:
        for shard, levels in _load_levels(batches, model):
            weights = model.read_shard("weights", shard, BackoffWeights)
            contexts = map(
                arrays.row_cells, backoff.decode_contexts(levels, model.radix)
            )
            for context_keys, level in zip(contexts, weights, strict=True):
                yield pa.record_batch(
                    {"context": context_keys, "weight": level.backoffs}
                )

    pending = parcels.mapInArrow(
        unpack_pending_contexts, "doc_id bigint, context binary"
    )
    split_shards = _create_shard_range(parcels.sparkSession, model.split_shards)
    weight_lookup = (
        union_by_name(
            [
                split_shards.mapInArrow(
                    read_backoff_weights, "context binary, weight double"
                ),
                pending,
            ]
        )
        .groupBy("context")
        .agg(F.max("weight").alias("weight"), F.count("doc_id").alias("tokens"))
        .filter(col("weight").isNotNull() & (col("tokens") > 0))
    )
    weighted = join_lookup(pending, weight_lookup, ["context"], weight="tokens")
    return weighted.select("doc_id", log10("weight").alias("score"))
