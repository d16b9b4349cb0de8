"""Detect and remove passages that are exact or near duplicates of a passage in an earlier document.

The search follows Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model memorization
evaluation" (2023), with word shingles as its tokens. In this module, an n-gram is ``min_words`` consecutive words.

1. For each hash function, a Cartesian tree groups a document's n-grams into compact windows that share a min-hash.
   There are about two per ``min_words`` words, and they are the only data shuffled for a document with no duplicates.
2. Each window is linked to the first document with its min-hash, so links grow linearly with the number of copies.
3. An interval join finds the ranges where windows from enough hash functions overlap and point to the same source.
4. Those candidates are verified against the source text by exact Jaccard similarity.
5. The first document with a min-hash may share only a short phrase, as is common in a large corpus, masking the true
   source. Overlapping windows that remain unmatched are verified against the first document with that *combination*
   of min-hashes.
6. An unverified n-gram that shares all its min-hashes with an earlier one is compared exactly with all such n-grams.
7. The first document may also be a less similar variant, for example of a template. N-grams with words not yet marked
   for removal are compared with all other earlier documents that share their min-hashes, in tiles of bounded size,
   until one matches or none is left.

Every exact duplicate is therefore found, and a near duplicate is verified if it shares enough min-hashes with its
source, regardless of which other documents have them. With the defaults, 97% of single n-grams at the similarity
threshold share enough, and longer or more similar passages nearly always do.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    every,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tillwatch.llm.compact_windows import (
    Sources,
    build_compact_windows,
    find_candidate_texts,
    has_earlier_occurrence,
    batch_find_similar_ranges,
)
from tillwatch.llm.words import (
    batch_word_hashes,
    make_text_udf,
    ngram_hashes,
    ngram_starts,
    split_words,
    utf8_texts,
    word_hashes,
    word_offsets,
)
from tillwatch.operators.joins import is_small, lookup_join, prefilter_by_keys
from tillwatch.operators.slices import hot_key_condition
from tillwatch.workspace import Materializer, materialize, release, scratch_tables

PASSAGE_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start", "source_end")
WINDOW_COLUMNS = ("doc_id", "key", "place", "first", "last")
NGRAM_COLUMNS = ("head", "tail", "doc_id", "place")
TEXTS_PER_BATCH = 256
EXCERPTS_PER_STEP = 1024
BYTES_PER_BATCH = 2**19
EXCERPTS_PER_VISIT = 256
# Number of sources an excerpt is compared with per attempt, until it is fully matched or no sources remain.
SOURCES_PER_ATTEMPT = 4
# Approximate number of excerpts on each side of a tile's comparison.
EXCERPTS_PER_BLOCK = 2048
# Min-hashes are looked up in combinations of size ``min_votes`` to ``min_votes + EXTRA_VOTES``.
EXTRA_VOTES = 2
_PAIR_KEYS = ("doc_id", "source_id")
_CANDIDATE_KEYS = (*_PAIR_KEYS, "start")
_TILE_KEYS = ("bucket", "block", "source_block")


@dataclass(frozen=True)
class PassageSearch:
    """Find duplicate passages of at least ``min_words`` words. Candidates need ``min_votes`` of ``hash_functions`` votes.

    Earlier means a smaller ``doc_id``; repetition within a document is ignored. Documents are searched in full, and
    null, empty or short texts yield no passages. Rows with the same id are treated as one document, so duplicate rows
    get the same result and are not matched to each other. Rows with a null id are excluded from the search. Empty input
    produces empty output.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_jaccard: float = 0.8
    hash_functions: int = 4
    min_votes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_votes <= self.hash_functions
        ):
            raise ValueError(
                "A passage must hold a shingle, and there must be enough hash functions to vote"
            )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return duplicates as ``PASSAGE_COLUMNS``. Word offsets are 0-based, ends are exclusive, and rows may overlap."""
        texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
            col("doc_id").isNotNull()
        )
        with scratch_tables() as store:
            windows = store(
                texts.mapInArrow(self._windows, _bigint_schema(WINDOW_COLUMNS)),
                "windows",
            )
            shared_windows = materialize(
                _with_first_occurrence(windows, store).distinct(), "shared-windows"
            )
        with scratch_tables() as store:
            candidate_requests = _build_excerpt_requests(
                self._candidates(shared_windows, self.min_votes)
            )
            verified = materialize(
                self._verified(_with_excerpts(candidate_requests, texts, store)),
                "verified-passages",
            )

        with scratch_tables() as store:
            fallback_requests = _build_excerpt_requests(
                self._candidates(
                    self._hidden_sources(shared_windows, verified, store), min_votes=1
                )
            )
            requests = fallback_requests.unionByName(
                self._disputed(shared_windows, verified, store)
            )
            excerpts, has_source = store(
                _with_excerpts(requests, texts, store), "excerpts"
            ), isnotnull("tag.source_id")
            near_matches = self._verified(excerpts.filter(has_source))
            exact_matches = self._exact_repeats(excerpts.filter(~has_source), store)
            matches = verified.unionByName(
                materialize(
                    near_matches.unionByName(exact_matches), "recovered-passages"
                )
            )

        with scratch_tables() as store:
            excerpts = materialize(
                _with_excerpts(
                    self._unsettled(shared_windows, matches, store), texts, store
                ),
                "unsettled-excerpts",
            )
        release(shared_windows)
        return matches.unionByName(self._from_other_holders(excerpts, texts))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages and their trailing whitespace from ``text``, keeping the first occurrence.

        Adds the disjoint ``removed_spans``, their total length ``removed_words``, and ``shares_passage``, which is also
        true for source documents. Existing columns with these names are overwritten; others pass through.
        """
        passages = self.passages(docs)
        spans = _merge_spans(
            passages, ["doc_id"], F.min("source_id").alias("source_id")
        )
        sources = passages.select(col("source_id").alias("doc_id")).distinct()
        span = when(col("start").isNotNull(), struct("start", "end", "source_id"))
        grouped_spans = spans.unionByName(sources, allowMissingColumns=True).groupBy(
            "doc_id"
        )
        spans_by_doc = materialize(
            grouped_spans.agg(sort_array(collect_list(span)).alias("spans")), "cuts"
        )

        text = col("row.text")
        removed_spans = coalesce("spans", array())
        deduplicated_text = make_text_udf(_remove_spans, BinaryType())(
            text, to_json(removed_spans)
        ).cast("string")
        row = (
            col("row")
            .withField("text", when(text.isNotNull(), deduplicated_text))
            .withField("shares_passage", col("spans").isNotNull())
            .withField(
                "removed_words",
                aggregate(removed_spans, lit(0).cast("bigint"), _add_span_length),
            )
            .withField("removed_spans", removed_spans)
        )
        joined = lookup_join(
            docs.select("doc_id", struct("*").alias("row")), spans_by_doc, "doc_id"
        )
        return joined.select(row.alias("row")).select("row.*")

    @property
    def _width(self) -> int:
        """Number of shingles in an n-gram."""
        return self.min_words - self.shingle_words + 1

    def _shingles(self, text: bytes) -> np.ndarray:
        return ngram_hashes(word_hashes(text), self.shingle_words)

    def _batch_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of a batch of excerpts and the shingle count of each."""
        hashes, word_counts = batch_word_hashes(texts)
        starts, lengths = ngram_starts(word_counts, self.shingle_words)
        return ngram_hashes(hashes, self.shingle_words)[starts], lengths

    def _windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield compact windows, where ``key`` is the min-hash and ``place`` is the offset of its shingle.

        A key modulo ``hash_functions`` is the index of its hash function. Repetitive text produces consecutive windows
        with the same key, which are merged before the shuffle.
        """
        multipliers = np.random.PCG64(self.seed).random_raw(
            self.hash_functions
        ) | np.uint64(1)
        for batch in _split_batches(batches, TEXTS_PER_BATCH):
            doc_shingles = [self._shingles(text) for text in utf8_texts(batch["text"])]
            shingles = np.concatenate(doc_shingles)
            lengths = np.array([len(hashes) for hashes in doc_shingles])
            doc_ids = batch["doc_id"].to_numpy()
            offsets = np.cumsum(lengths) - lengths
            for hash_index, multiplier in enumerate(multipliers):
                hashes = shingles * multiplier
                doc_index, pivot, first, last = build_compact_windows(
                    hashes, lengths, self._width
                )
                keys = hashes[offsets[doc_index] + pivot].view(np.int64)
                keys += hash_index - keys % self.hash_functions
                is_run_start = (first == 0) | (keys != np.roll(keys, 1))
                columns = [
                    doc_ids[doc_index[is_run_start]],
                    keys[is_run_start],
                    pivot[is_run_start],
                    first[is_run_start],
                    last[np.roll(is_run_start, -1)],
                ]
                yield pa.record_batch(columns, names=WINDOW_COLUMNS)

    def _candidates(self, shared_windows: DataFrame, min_votes: int) -> DataFrame:
        """Return the word ranges whose n-grams have enough votes for one source, with the source range to compare.

        Ranges are padded by one n-gram on each side, because the ends of a near duplicate may lack votes by chance.
        """
        shift = col("source_place") - col("place")
        votes = shared_windows.filter(_is_after_source()).withColumns(
            {"shift": shift, "weight": lit(1)}
        )
        return self._widened(
            _compute_overlap_depth(votes, _PAIR_KEYS).filter(col("depth") >= min_votes)
        )

    def _widened(self, intervals: DataFrame) -> DataFrame:
        """Build padded candidates around the n-grams starting in ``[at, until)``, offset from the source by ``shift``."""
        start = col("at") - self.min_words
        end = self._end_of_last(col("until")) + self.min_words
        padded = intervals.withColumns({"start": greatest(start, lit(0)), "end": end})
        ranges = _merge_spans(
            padded,
            _PAIR_KEYS,
            F.min("shift").alias("least"),
            F.max("shift").alias("most"),
        )
        shift_tolerance = round(self.min_words * (1 - self.min_jaccard))
        source_range = {
            "source_start": greatest(
                col("start") + col("least") - shift_tolerance, lit(0)
            ),
            "source_end": col("end") + col("most") + shift_tolerance,
        }
        return ranges.withColumns(source_range).select(*PASSAGE_COLUMNS)

    def _hidden_sources(
        self, shared_windows: DataFrame, verified: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return joint windows of previously seen min-hashes outside verified passages, with their first occurrence."""
        passages = verified.select("doc_id", col("start").alias("place"), "end")
        unmatched_windows = (
            shared_windows.filter(_is_after_source())
            .select(*WINDOW_COLUMNS)
            .unionByName(passages, allowMissingColumns=True)
            .withColumn(
                "reach",
                F.max("end").over(Window.partitionBy("doc_id").orderBy("place")),
            )
            .filter(col("place") + self.shingle_words > coalesce("reach", lit(0)))
        )
        query_windows = store(
            self._joint_windows(unmatched_windows), "unexplained-windows"
        )
        keys = query_windows.select(explode("keys").alias("key")).distinct()
        source_windows = self._joint_windows(
            lookup_join(shared_windows, keys, "key", "left_semi")
        )
        first_occurrences = source_windows.groupBy("key").agg(
            F.min(struct("doc_id", "place")).alias("source")
        )
        sources = first_occurrences.select("key", "source.*").toDF(
            "key", "source_id", "source_place"
        )
        return lookup_join(
            query_windows.drop("keys"), store(sources, "joint-holders"), "key"
        )

    def _joint_windows(
        self, windows: DataFrame, extra_votes: int = EXTRA_VOTES
    ) -> DataFrame:
        """Intersect combinations of a document's overlapping windows, hashing their ``keys`` into a composite ``key``.

        A sweep line tracks each hash function's latest window and emits a combination once, when its last window opens.
        """
        hash_indices = range(self.hash_functions)
        sizes = range(self.min_votes, self.min_votes + extra_votes + 1)
        combinations = [
            lit(list(combination))
            for size in sizes
            for combination in itertools.combinations(hash_indices, size)
        ]
        hash_index = pmod("key", lit(self.hash_functions)).cast("int")
        window = struct("key", "place", "last")
        window_spec = (
            Window.partitionBy("doc_id")
            .orderBy("first", "key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        latest_windows = array(
            *(
                F.last(when(hash_index == index, window), True).over(window_spec)
                for index in hash_indices
            )
        )
        # Unroll the array access, because Spark has no codegen for higher-order array functions.
        members = [get("latest", get("functions", index)) for index in range(sizes[-1])]
        size = F.size("functions")
        keys = [member["key"] for member in members]
        overlap_conditions = (
            (size <= index) | (member["last"] >= col("first"))
            for index, member in enumerate(members)
        )
        return (
            windows.withColumn("latest", latest_windows)
            .withColumn("functions", explode(array(*combinations)))
            .filter(array_contains("functions", hash_index))
            .filter(reduce(and_, overlap_conditions))
            .select(
                "doc_id",
                xxhash64(*keys).alias("key"),
                members[0]["place"].alias("place"),
                "first",
                least("last", *(member["last"] for member in members)).alias("last"),
                F.slice(array(*keys), 1, size).alias("keys"),
            )
        )

    def _from_other_holders(self, excerpts: DataFrame, texts: DataFrame) -> DataFrame:
        """Match the remaining ``excerpts`` against any earlier document that shares enough of their min-hashes."""
        with scratch_tables() as store:
            tiles = self._tiled(
                excerpts.select("tag.*", "doc_id", "start", "words"), store
            )
            sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
                *_TILE_KEYS, "doc_id", "start"
            )
            matches = materialize(
                sorted_tiles.mapInArrow(
                    self._search_tiles, _bigint_schema(PASSAGE_COLUMNS)
                ),
                "other-matches",
            )
        release(excerpts)
        if matches.isEmpty():
            return matches
        interval_columns = {
            "at": col("start"),
            "until": col("end") - self.min_words + 1,
            "shift": explode(
                array(
                    col("source_start") - col("start"), col("source_end") - col("end")
                )
            ),
        }
        padded_requests = _build_excerpt_requests(
            self._widened(matches.withColumns(interval_columns))
        )
        with scratch_tables() as store:
            extended_matches = materialize(
                self._verified(_with_excerpts(padded_requests, texts, store)),
                "other-passages",
            )
        return extended_matches.unionByName(
            matches.filter(col("end") - col("start") >= self.min_words)
        )

    def _unsettled(
        self, shared_windows: DataFrame, matches: DataFrame, store: Materializer
    ) -> DataFrame:
        """Build excerpt requests for joint windows with unmatched words and for all their earlier occurrences.

        Windows with unmatched words are the queries, flagged as ``wanted``. Joint windows with the same first min-hash,
        their ``bucket``, share one excerpt.
        """
        spans = (
            _merge_spans(matches, ["doc_id"])
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end")).alias("cut"))
        )
        removed_spans = store(spans, "cuts-so-far")
        start = col("first")
        end = col("last") + self.min_words

        def filter_unmatched(windows: DataFrame) -> DataFrame:
            return (
                lookup_join(windows, removed_spans, "doc_id")
                .filter(~_is_in_removed_span(start, end))
                .drop("cut")
            )

        query_windows = store(
            filter_unmatched(
                self._joint_windows(
                    filter_unmatched(shared_windows.filter(_is_after_source())), 0
                )
            ),
            "uncut-windows",
        )
        latest_queries = store(
            query_windows.groupBy("key", "keys").agg(F.max("doc_id").alias("latest")),
            "uncut-keys",
        )
        keys = latest_queries.select(explode("keys").alias("key")).distinct()
        joint_windows = self._joint_windows(
            lookup_join(shared_windows, keys, "key", "left_semi"), 0
        )
        earlier_windows = lookup_join(
            joint_windows, latest_queries.drop("keys"), "key", "inner"
        ).filter(col("doc_id") < col("latest"))
        source_windows = store(earlier_windows.drop("latest"), "earlier-holders")
        first_occurrences = store(
            source_windows.groupBy("key").agg(F.min("doc_id").alias("source_id")),
            "earliest-holders",
        )
        queries_with_source = lookup_join(
            query_windows, first_occurrences, "key", "inner"
        ).filter(_is_after_source())
        bucket_members = (
            queries_with_source.unionByName(source_windows, allowMissingColumns=True)
            .groupBy(col("keys")[0].alias("bucket"), "doc_id", "place")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                (F.count("source_id") > 0).alias("wanted"),
            )
        )
        overlapping_spans = F.filter(
            "cut", lambda span: (span["start"] < end) & (span["end"] > start)
        ).alias("cut")
        tag = struct("bucket", "wanted", overlapping_spans).alias("tag")
        return lookup_join(bucket_members, removed_spans, "doc_id").select(
            tag, "doc_id", start.alias("start"), end.alias("end")
        )

    def _tiled(self, excerpts: DataFrame, store: Materializer) -> DataFrame:
        """Assign excerpts to tiles as queries (``wanted``), sources (``holds``), or both.

        A bucket that fits in one block is a single tile, so its excerpts are shuffled once. Larger buckets have their
        sources deduplicated first.
        """
        bucket_sizes = excerpts.groupBy("bucket").count()
        large_buckets = store(
            bucket_sizes.filter(col("count") > EXCERPTS_PER_BLOCK), "large-buckets"
        )
        single_tile_columns = {
            "block": lit(0),
            "source_block": lit(0),
            "holds": lit(True),
        }
        if large_buckets.isEmpty():
            return excerpts.withColumns(single_tile_columns)
        small_bucket_rows, large_bucket_rows = (
            lookup_join(excerpts, large_buckets, "bucket", how)
            for how in ("left_anti", "left_semi")
        )
        queries = store(self._plausible(large_bucket_rows, store), "plausible-excerpts")
        first_occurrences = large_bucket_rows.groupBy("bucket", "words").agg(
            F.min(struct("doc_id", "start")).alias("first")
        )
        tiles = _build_tiles(
            queries,
            first_occurrences.select("bucket", "words", "first.*"),
            large_bucket_rows,
            store,
        )
        return small_bucket_rows.withColumns(single_tile_columns).unionByName(tiles)

    def _plausible(self, excerpts: DataFrame, store: Materializer) -> DataFrame:
        """The wanted members, less those of crowded buckets that not even all earlier members together could explain.

        Many texts with one line in common crowd a bucket. This clears them in linear time, before any tile is made.
        """
        queries = excerpts.filter("wanted")
        excerpt_keys = ["bucket", "doc_id", "start"]
        bucket_sizes = queries.groupBy("bucket").count()
        hot_buckets = store(
            bucket_sizes.filter(col("count") > EXCERPTS_PER_BLOCK), "crowded-buckets"
        )
        if hot_buckets.isEmpty():
            return queries
        hashes = make_text_udf(
            lambda words: self._shingles(words).view(np.int64), ArrayType(LongType())
        )("words")
        position = col("start") + col("place")
        shingles = store(
            lookup_join(excerpts, hot_buckets, "bucket", "left_semi")
            .select(*excerpt_keys, "cut", posexplode(hashes).alias("place", "key"))
            .select(
                *excerpt_keys,
                "place",
                "key",
                _is_in_removed_span(position, position + self.shingle_words).alias(
                    "is_cut"
                ),
            ),
            "crowded-shingles",
        )
        min_shared = max(math.ceil(self.min_jaccard * self._width), 1)
        seen_positions = col("old")
        distances = transform(
            seen_positions,
            lambda first, index: get(seen_positions, index + min_shared - 1) - first,
        )
        candidates = store(
            _with_first_occurrence(shingles, store)
            .filter(_is_after_source())
            .groupBy(*excerpt_keys)
            .agg(
                sort_array(collect_set("place")).alias("old"),
                every("is_cut").alias("all_cut"),
            )
            .filter(~col("all_cut") & (array_min(distances) < self._width))
            .select(*excerpt_keys),
            "plausible-members",
        )
        release(shingles)
        non_hot_queries = lookup_join(queries, hot_buckets, "bucket", "left_anti")
        return non_hot_queries.unionByName(
            lookup_join(queries, candidates, excerpt_keys, "left_semi")
        )

    def _search_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            passage
            for grouped_batch in _rebatch_by_group(batches, _TILE_KEYS)
            for passage in self._search_step(*grouped_batch)
        )

    def _search_step(
        self, excerpts: pa.RecordBatch, tile_ids: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Search complete tiles, comparing pairwise only the excerpts that could match all their sources combined."""
        shingles, lengths = self._batch_shingles(excerpts["words"])
        doc_ids, starts, is_query, is_source = _to_numpy_arrays(
            excerpts, ["doc_id", "start", "wanted", "holds"]
        )
        rows = np.repeat(np.arange(len(excerpts)), lengths)
        bounds = [0, *np.cumsum(lengths).tolist()]
        slices = list(itertools.starmap(slice, itertools.pairwise(bounds)))
        seen_earlier = is_query[rows] & has_earlier_occurrence(
            shingles, tile_ids[rows], doc_ids[rows], is_source[rows]
        )
        unmatched = seen_earlier & self._uncut(excerpts["cut"], starts, lengths)
        candidate_rows = find_candidate_texts(
            seen_earlier, unmatched, lengths, self._width, self.min_jaccard
        )
        pending_sources = {}
        for tile_id, query_rows in itertools.groupby(
            candidate_rows.tolist(), tile_ids.item
        ):
            distinct_sources = {}
            for row in filter(
                is_source.item,
                range(*np.searchsorted(tile_ids, [tile_id, tile_id + 1])),
            ):
                distinct_sources.setdefault(shingles[slices[row]].tobytes(), row)
            source_rows = np.array(list(distinct_sources.values()), np.int32)
            sources = Sources(
                [shingles[slices[row]] for row in source_rows],
                self._width,
                self.min_jaccard,
            )
            for query_row in query_rows:
                num_earlier = np.searchsorted(doc_ids[source_rows], doc_ids[query_row])
                pending_sources[query_row] = source_rows[
                    sources.likely(
                        shingles[slices[query_row]],
                        unmatched[slices[query_row]],
                        num_earlier,
                    )
                ]
        for query_row, row, first, last, *source_range in self._try_in_turn(
            pending_sources, shingles, unmatched, slices
        ):
            yield (
                *self._in_words(doc_ids[query_row], starts[query_row], first, last),
                *self._in_words(doc_ids[row], starts[row], *source_range),
            )

    def _try_in_turn(
        self,
        pending_sources: dict[int, np.ndarray],
        shingles: np.ndarray,
        unmatched: np.ndarray,
        slices: Sequence[slice],
    ) -> Iterator[tuple[int, ...]]:
        """Compare each excerpt with its sources in order, until no ``unmatched`` shingles or no sources remain.

        Yields the query row, source row and bounds of each similar range with an unmatched shingle. A range shorter
        than an n-gram may continue outside the excerpt, so it is also yielded, but is not marked as matched.
        """
        while pairs := [
            (query_row, row)
            for query_row, rows in pending_sources.items()
            for row in rows[:SOURCES_PER_ATTEMPT].tolist()
        ]:
            sides = ([shingles[slices[row]] for row in side] for side in zip(*pairs))
            queries, sources = (
                (np.concatenate(arrays), np.array(list(map(len, arrays))))
                for arrays in sides
            )
            ranges = batch_find_similar_ranges(
                *queries, *sources, self._width, self.min_jaccard
            )
            for pair_index, similar_ranges in itertools.groupby(
                ranges.tolist(), itemgetter(0)
            ):
                query_row, row = pairs[pair_index]
                query_unmatched = unmatched[slices[query_row]]
                if set(
                    shingles[slices[query_row]][query_unmatched].tolist()
                ).isdisjoint(shingles[slices[row]].tolist()):
                    continue
                for _, first, last, *source_range in similar_ranges:
                    if query_unmatched[first : last + 1].any():
                        yield query_row, row, first, last, *source_range
                    if last - first + 1 >= self._width:
                        query_unmatched[first : last + 1] = False
            remaining_sources = (
                (query_row, rows[SOURCES_PER_ATTEMPT:])
                for query_row, rows in pending_sources.items()
            )
            pending_sources = {
                query_row: rows
                for query_row, rows in remaining_sources
                if len(rows) and unmatched[slices[query_row]].any()
            }

    def _uncut(
        self, removed_spans: pa.Array, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the concatenated shingles not contained in any of their excerpt's ``removed_spans``."""
        rows = np.repeat(
            np.arange(len(removed_spans)),
            removed_spans.value_lengths().fill_null(0).to_numpy(),
        )
        start, end = _to_numpy_arrays(
            pa.RecordBatch.from_struct_array(removed_spans.flatten()), ["start", "end"]
        )
        low = (start - starts[rows]).clip(0, lengths[rows])
        high = (end - self.shingle_words + 1 - starts[rows]).clip(low, lengths[rows])
        offsets = (np.cumsum(lengths) - lengths)[rows]
        deltas = np.zeros(lengths.sum() + 1, np.int64)
        np.add.at(deltas, offsets + low, 1)
        np.add.at(deltas, offsets + high, -1)
        return np.cumsum(deltas[:-1]) == 0

    def _verified(self, excerpts: DataFrame) -> DataFrame:
        is_source = (col("doc_id") == col("tag.source_id")).alias("is_source")
        pair_excerpts = excerpts.select(
            "tag.*", is_source, col("start").alias("origin"), "words"
        )
        sorted_excerpts = pair_excerpts.repartition(
            *_CANDIDATE_KEYS
        ).sortWithinPartitions(*_CANDIDATE_KEYS)
        return sorted_excerpts.mapInArrow(self._verify, _bigint_schema(PASSAGE_COLUMNS))

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts, candidate_ids in _rebatch_by_group(batches, _CANDIDATE_KEYS):
            doc_ids, source_ids, is_source, offsets = _to_numpy_arrays(
                excerpts, [*_PAIR_KEYS, "is_source", "origin"]
            )
            # Duplicate input rows produce the same side of a pair more than once, so keep one row per side.
            selected_rows = np.zeros((2, candidate_ids[-1] + 1), np.int64)
            np.maximum.at(
                selected_rows,
                (is_source.astype(int), candidate_ids),
                np.arange(len(excerpts)),
            )
            queries, sources = (
                self._batch_shingles(excerpts["words"].take(rows))
                for rows in selected_rows
            )
            ranges = batch_find_similar_ranges(
                *queries, *sources, self._width, self.min_jaccard
            )
            pair_index, first, last, *source_range = ranges[
                ranges[:, 2] - ranges[:, 1] + 1 >= self._width
            ].T
            rows, source_rows = selected_rows[:, pair_index]
            duplicates = self._in_words(doc_ids[rows], offsets[rows], first, last)
            originals = self._in_words(
                source_ids[rows], offsets[source_rows], *source_range
            )
            yield pa.record_batch([*duplicates, *originals], names=PASSAGE_COLUMNS)

    def _in_words(
        self, doc_id: ArrayLike, start: ArrayLike, first: ArrayLike, last: ArrayLike
    ) -> tuple:
        return doc_id, start + first, start + last + self.shingle_words

    def _disputed(
        self, shared_windows: DataFrame, verified: DataFrame, store: Materializer
    ) -> DataFrame:
        """Build excerpt requests for unverified n-grams with the same min-hash signature as an earlier one.

        All other n-grams with those signatures are requested too.
        """
        verified_intervals = verified.select(
            "doc_id",
            col("start").alias("first"),
            (col("end") - self.min_words).alias("last"),
            lit(-self.hash_functions).alias("weight"),
        )
        votes = shared_windows.select(
            "doc_id",
            "first",
            "last",
            _is_after_source().cast("int").alias("weight"),
            "key",
        )
        # The running XOR adds a window's key to the signature at its start and removes it at its end.
        window_spec = Window.partitionBy("doc_id").orderBy("at")
        window_count_delta = (
            when(col("key").isNull(), 0)
            .when(col("at") == col("first"), 1)
            .otherwise(-1)
        )
        runs = store(
            _compute_overlap_depth(
                votes.unionByName(verified_intervals, allowMissingColumns=True),
                ["doc_id"],
            )
            .withColumns(
                {
                    "signature": bit_xor("key").over(window_spec),
                    "windows": F.sum(window_count_delta).over(window_spec),
                }
            )
            .filter(
                (col("windows") >= self.hash_functions) & (col("until") > col("at"))
            )
            .select(
                "signature",
                "doc_id",
                "at",
                "until",
                (col("depth") >= self.hash_functions).alias("disputed"),
            ),
            "shared-stretches",
        )
        signatures = runs.filter("disputed").select("signature").distinct()
        matching_runs = runs.join(
            signatures.hint("rebalance"), "signature", "left_semi"
        )
        has_earlier = F.min("doc_id") < F.max(when(col("disputed"), col("doc_id")))
        duplicate_signatures = (
            matching_runs.groupBy("signature")
            .agg(has_earlier.alias("has_earlier"))
            .filter("has_earlier")
        )
        candidate_runs = lookup_join(
            runs,
            store(duplicate_signatures, "repeated-signatures"),
            "signature",
            "left_semi",
        )
        merged_spans = _merge_spans(
            candidate_runs.withColumnsRenamed({"at": "start", "until": "end"}),
            ["doc_id"],
        )
        null_source_id = lit(None).cast("bigint")
        return merged_spans.select(
            _comparison_key(null_source_id),
            "doc_id",
            "start",
            self._end_of_last(col("end")).alias("end"),
        )

    def _exact_repeats(self, excerpts: DataFrame, store: Materializer) -> DataFrame:
        """Return the merged spans of the excerpts' n-grams that appear verbatim in an earlier document."""
        digests = excerpts.select("doc_id", "start", "words").mapInArrow(
            self._digests, _bigint_schema(NGRAM_COLUMNS)
        )
        ngrams = store(digests, "stretches")
        span_columns = {"start": col("place"), "end": col("place") + self.min_words}
        duplicates = (
            _with_first_occurrence(ngrams, store, ["head", "tail"])
            .filter(_is_after_source())
            .withColumns(span_columns)
        )
        source_start = F.min("source_place")
        source_end = F.max("source_place") + self.min_words
        return _merge_spans(
            duplicates,
            _PAIR_KEYS,
            source_start.alias("source_start"),
            source_end.alias("source_end"),
        )

    def _digests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each half of every n-gram separately, because a single hash would collide across trillions of n-grams."""
        half = self.min_words // 2
        for excerpts in _split_batches(batches, TEXTS_PER_BATCH):
            hashes, word_counts = batch_word_hashes(excerpts["words"])
            offsets, ngram_counts = ngram_starts(word_counts, self.min_words)
            doc_ids, starts = _to_numpy_arrays(excerpts, ["doc_id", "start"])
            head = ngram_hashes(hashes, half)[offsets]
            tail = ngram_hashes(hashes, self.min_words - half)[offsets + half]
            positions = offsets + np.repeat(
                starts - (np.cumsum(word_counts) - word_counts), ngram_counts
            )
            columns = [
                head.view(np.int64),
                tail.view(np.int64),
                np.repeat(doc_ids, ngram_counts),
                positions,
            ]
            yield pa.record_batch(columns, names=NGRAM_COLUMNS)

    def _end_of_last(self, until: Column) -> Column:
        """Return the end offset of the last n-gram that starts before ``until``."""
        return until - 1 + self.min_words


def _with_first_occurrence(
    df: DataFrame, store: Materializer, keys: Sequence[str] = ("key",)
) -> DataFrame:
    """Return rows with duplicate ``keys``, adding the ``source_id`` and ``source_place`` of the first occurrence.

    Non-hot keys need a single shuffle. Hot keys are reduced by partial aggregation and joined back instead.
    """
    first_occurrence = F.min(struct("doc_id", "place"))
    window_spec = Window.partitionBy(*keys)
    is_hot = hot_key_condition(df, keys[0], "doc_id")
    non_hot_rows = df if is_hot is None else df.filter(~is_hot)
    with_counts = non_hot_rows.withColumns(
        {
            "source": first_occurrence.over(window_spec),
            "holders": F.count("*").over(window_spec),
        }
    )
    duplicates = with_counts.filter(col("holders") > 1).drop("holders")
    if is_hot is not None:
        hot_rows = df.filter(is_hot)
        hot_key_sources = store(
            hot_rows.groupBy(*keys).agg(first_occurrence.alias("source")),
            "first-holders",
        )
        duplicates = duplicates.unionByName(
            lookup_join(hot_rows, hot_key_sources, list(keys))
        )
    return duplicates.select(*df.columns, "source.*").toDF(
        *df.columns, "source_id", "source_place"
    )


def _is_after_source() -> Column:
    return col("source_id") < col("doc_id")


def _is_in_removed_span(start: Column, end: Column) -> Column:
    """Check whether the word range is contained in one of the spans in the ``cut`` column."""
    return coalesce(
        exists("cut", lambda span: (span["start"] <= start) & (span["end"] >= end)),
        lit(False),
    )


def _build_tiles(
    wanted: DataFrame, holders: DataFrame, excerpts: DataFrame, store: Materializer
) -> DataFrame:
    """Pair every block of queries (``wanted``) with every block of sources (``holders``) in the same bucket."""
    rows_to_count = wanted.select("bucket", "wanted").unionByName(
        excerpts.select("bucket"), allowMissingColumns=True
    )
    count_conditions = {
        "blocks": col("wanted").isNotNull(),
        "source_blocks": col("wanted").isNull(),
    }
    block_counts = (
        ceil(count_if(condition) / EXCERPTS_PER_BLOCK).alias(name)
        for name, condition in count_conditions.items()
    )
    bucket_sizes = store(
        rows_to_count.groupBy("bucket").agg(*block_counts).filter(col("blocks") > 0),
        "bucket-sizes",
    )

    def assign_tiles(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> DataFrame:
        return (
            lookup_join(df, bucket_sizes, "bucket", "inner")
            .withColumn(
                block_column, pmod(xxhash64("doc_id", "start"), col(f"{block_column}s"))
            )
            .withColumn(
                other_block_column,
                explode(sequence(lit(0), col(f"{other_block_column}s") - 1)),
            )
            .drop(*count_conditions)
        )

    sources = assign_tiles(holders, "source_block", "block").withColumns(
        {"wanted": lit(False), "holds": lit(True)}
    )
    queries = assign_tiles(wanted, "block", "source_block").withColumn(
        "holds", lit(False)
    )
    return queries.unionByName(sources, allowMissingColumns=True)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[offset : offset + max_rows]
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def _to_numpy_arrays(batch: pa.RecordBatch, names: Sequence[str]) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches of complete groups with each row's 0-based group id. Input must be sorted by ``keys``."""
    remainder = None
    for batch in _split_batches(batches, EXCERPTS_PER_STEP):
        for chunk in _split_batches(
            [batch], max(len(batch) * BYTES_PER_BATCH // batch.nbytes, 1)
        ):
            rows = chunk if remainder is None else pa.concat_batches([remainder, chunk])
            key_values = np.stack(_to_numpy_arrays(rows, keys))
            group_ids = np.append(
                0, np.cumsum((key_values[:, 1:] != key_values[:, :-1]).any(axis=0))
            )
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield rows[:last_group_start], group_ids[:last_group_start]
            remainder = rows[last_group_start:]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), np.int64)


def _to_record_batches(passages: Iterator[tuple[int, ...]]) -> Iterator[pa.RecordBatch]:
    for rows in itertools.batched(passages, 10_000):
        yield pa.record_batch(list(np.array(rows, np.int64).T), names=PASSAGE_COLUMNS)


def _compute_overlap_depth(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a sweep-line interval join, computing ``depth`` as the total ``weight`` active over each ``[at, until)``."""
    start_event = struct(col("first").alias("at"), col("weight").alias("step"))
    end_event = struct((col("last") + 1).alias("at"), (-col("weight")).alias("step"))
    window_spec = Window.partitionBy(*keys).orderBy("at")
    events = intervals.select("*", inline(array(start_event, end_event)))
    return events.withColumns(
        {
            "depth": F.sum("step").over(window_spec),
            "until": lead("at").over(window_spec),
        }
    )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans that have the same ``keys``."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_ids = spans.withColumn(
        "gap", col("start") > previous_max_end
    ).withColumn("chain", count_if("gap").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        with_group_ids.groupBy(*keys, "chain").agg(*bounds, *aggregates).drop("chain")
    )


def _comparison_key(source_id: Column) -> Column:
    """Build the key that groups the excerpts to be compared."""
    return struct("doc_id", source_id.alias("source_id"), "start").alias("tag")


def _build_excerpt_requests(candidates: DataFrame) -> DataFrame:
    """Build two excerpt requests per candidate: one for its own range and one for its source range."""
    names = PASSAGE_COLUMNS[:3]
    source_range = struct(
        *(col(column).alias(name) for column, name in zip(PASSAGE_COLUMNS[3:], names))
    )
    return candidates.select(
        _comparison_key(col("source_id")), inline(array(struct(*names), source_range))
    )


def _with_excerpts(
    requests: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Add the excerpt text as ``words`` to each request of ``tag``, ``doc_id``, ``start`` and ``end``.

    A text is tokenized once per bounded group of requests, so a heavily copied source is spread across many tasks.
    If the requests are too large to broadcast, the texts are filtered to the requested ids before the shuffle.
    """
    requests = store(requests, "excerpt-requests")
    salt_counts = requests.groupBy("doc_id").agg(
        ceil(F.count("*") / EXCERPTS_PER_VISIT).alias("visits")
    )
    salt = pmod(xxhash64("tag"), col("visits")).alias("visit")
    grouped_requests = store(
        lookup_join(
            requests,
            store(salt_counts.filter(col("visits") > 1), "popular-texts"),
            "doc_id",
        )
        .groupBy("doc_id", salt)
        .agg(collect_set(struct(*requests.columns)).alias("requests")),
        "excerpt-lists",
    )
    texts_to_join = (
        texts
        if is_small(grouped_requests)
        else prefilter_by_keys(texts, grouped_requests.select("doc_id"))
    )
    joined = lookup_join(texts_to_join, grouped_requests, "doc_id", "inner")
    schema = StructType(list(requests.schema)).add("words", BinaryType())
    return joined.select("text", "requests").mapInArrow(_extract_excerpts, schema)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        excerpts = []
        num_emitted = 0
        ranges = zip(requests["start"].to_pylist(), requests["end"].to_pylist())
        for text, count in zip(
            utf8_texts(batch["text"]), batch["requests"].value_lengths().to_pylist()
        ):
            words = split_words(text)
            excerpts += (
                b" ".join(words[start:end])
                for start, end in itertools.islice(ranges, count)
            )
            if len(excerpts) >= EXCERPTS_PER_VISIT or num_emitted + len(
                excerpts
            ) == len(requests):
                yield requests.slice(num_emitted, len(excerpts)).append_column(
                    "words", pa.array(excerpts, pa.binary())
                )
                excerpts, num_emitted = [], num_emitted + len(excerpts)


def _remove_spans(text: bytes, spans_json: bytes) -> bytes:
    spans = json.loads(spans_json)
    if not spans:
        return text
    offsets = np.append(word_offsets(text), len(text))
    boundaries = [
        0,
        *(
            offsets[min(span[field], len(offsets) - 1)]
            for span in spans
            for field in ("start", "end")
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in itertools.batched(boundaries, 2))


def _add_span_length(total: Column, span: Column) -> Column:
    return total + span["end"] - span["start"]


def _bigint_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}` bigint" for name in columns)
