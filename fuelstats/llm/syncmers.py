"""Document fingerprints from closed syncmers (Edgar 2021), as Spark column expressions.

A k-mer is a sequence of ``k`` words and contains ``k - s + 1`` s-mers of ``s`` words each. It is a
closed syncmer if its first or last s-mer has the minimum hash. Selection depends only on the k-mer,
so a passage has the same anchors in every document that contains it, and any ``2k - s - 1``
consecutive words contain an anchor. About ``2 / (k - s + 1)`` of all k-mers are selected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    concat,
    explode,
    least,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fuelstats.llm.frames import select_texts


@dataclass(frozen=True)
class SyncmerSettings:
    """The k-mer (anchor) and s-mer lengths used to select syncmers, in words."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 1 and k - 1")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, as structs of 0-based word ``position`` and ``hash``.

        Text too short to contain a syncmer, including null or empty text, gets a single anchor at
        position 0 that hashes all of its words.
        """
        return self._select(
            text,
            lambda pos, hash_col: struct(pos.alias("position"), hash_col.alias("hash")),
        )

    def hashes(self, text: Column) -> Column:
        """Return a text's anchor hashes in order, without their positions."""
        return self._select(text, lambda _, hash_col: hash_col)

    def _select(
        self, text: Column, make_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        last_offset = self.k - self.s
        covering_offsets = [*range(0, last_offset, self.s), last_offset]

        def select_syncmers(smers: Column) -> Column:
            def is_closed(pos: Column) -> Column:
                window = (smers[pos + offset] for offset in range(last_offset + 1))
                return least(smers[pos], smers[pos + last_offset]) == least(*window)

            return transform(
                F.filter(_window_starts(smers, last_offset + 1), is_closed),
                lambda pos: make_anchor(
                    pos, xxhash64(*(smers[pos + offset] for offset in covering_offsets))
                ),
            )

        def extract_anchors(words: Column) -> Column:
            smers = transform(
                _window_starts(words, self.s),
                lambda pos: xxhash64(
                    *(words[pos + offset] for offset in range(self.s))
                ),
            )
            fallback = array(make_anchor(lit(0), xxhash64(words)))
            return _let(
                _let(smers, select_syncmers),
                lambda syncmers: when(size(syncmers) > 0, syncmers).otherwise(fallback),
            )

        normalized = coalesce(text, lit(""))
        for whitespace in "\t\n\v\f\r":
            normalized = replace(normalized, lit(whitespace), lit(" "))
        return _let(array_remove(split(normalized, " "), ""), extract_anchors)


def fingerprint_documents(
    docs: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Return ``doc_id``, ``anchors`` and ``fingerprint`` for every row, including duplicates.

    Texts with the same word sequence have the same fingerprint. No shuffle is required.
    """
    anchors_df = select_texts(docs).select(
        "doc_id", settings.anchors(F.col("text")).alias("anchors")
    )
    return anchors_df.withColumn("fingerprint", format_hashes(F.col("anchors.hash")))


def compare_versions(
    docs: DataFrame, versions: list[str], settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with each ``<version>_text`` column.

    Each version adds ``<version>_fingerprint`` and the Jaccard similarity ``near_<version>``.
    All rows are preserved, and existing columns with these names are overwritten.
    """
    text_cols = {"own": "text"} | {
        f"of_{version}": f"{version}_text" for version in versions
    }
    hashes = struct(
        *(settings.hashes(F.col(col)).alias(name) for name, col in text_cols.items())
    )
    base_hashes = F.col("fingerprint.own")
    output_cols = {"fingerprint": format_hashes(base_hashes)}
    for version in versions:
        version_hashes = F.col("fingerprint")[f"of_{version}"]
        output_cols |= {
            f"{version}_fingerprint": format_hashes(version_hashes),
            f"near_{version}": jaccard_similarity(base_hashes, version_hashes),
        }
    # ``explode`` acts as an optimiser barrier, so each text is fingerprinted only once.
    return docs.withColumn("fingerprint", explode(array(hashes))).withColumns(
        output_cols
    )


def format_hashes(hashes: Column) -> Column:
    """Format anchor hashes as a space-separated hexadecimal string."""
    return array_join(transform(hashes, F.hex), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity, from 0 to 1, of two texts' anchor hashes."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def matching_positions(left: Column, right: Column) -> Column:
    """Return each shared anchor's first position in both texts: ``position``, ``other_position``.

    Matches with the same offset between the two positions belong to one shared passage.
    """

    def tag_with_side(anchors: Column, sign: int) -> Column:
        # Signed positions make a hash's first occurrences on the two sides adjacent after sorting.
        return transform(
            anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"),
                (sign * (anchor["position"] + 1)).alias("place"),
            ),
        )

    def extract_matches(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            same_hash = merged[i]["hash"] == merged[i + 1]["hash"]
            return same_hash & (merged[i]["place"] < 0) & (merged[i + 1]["place"] > 0)

        return transform(
            F.filter(_window_starts(merged, 2), is_match),
            lambda i: struct(
                (-merged[i]["place"] - 1).alias("position"),
                (merged[i + 1]["place"] - 1).alias("other_position"),
            ),
        )

    sorted_anchors = sort_array(
        concat(tag_with_side(left, -1), tag_with_side(right, 1))
    )
    return sort_array(_let(sorted_anchors, extract_matches))


def _window_starts(items: Column, width: int) -> Column:
    """Return the start index of every full sliding window of ``width`` items."""
    count = size(items)
    empty_array = array().cast("array<int>")
    return when(count >= width, sequence(lit(0), count - width)).otherwise(empty_array)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often the lambdas in ``body`` refer to it."""
    return transform(array(value), body)[0]
