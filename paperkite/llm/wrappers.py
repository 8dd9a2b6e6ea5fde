"""Main-text extraction from web pages by per-site wrapper induction.

``tree_matching`` aligns the outlines of a host's pages with a *wrapper*, a template tree that is
extended with any unmatched nodes (Zhai and Liu, 2005). A slot whose texts recur across pages is
classified as template. ``page_content`` then locates the article among the variable slots, since
adverts and comments vary too.

A host's distinct outlines are aligned in cohorts, and the resulting wrappers are merged level by
level until one remains. Its slots are then classified using counts over all pages of the host. This
handles skew: a host with a third of the crawl is spread over all tasks but still gets one template.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperkite.llm.batches import Batches, to_list_array, map_batches, map_partitions
from paperkite.llm.documents import sanitize_text
from paperkite.llm.page_content import CONTENT, TEMPLATE, SlotStats, Layout
from paperkite.llm.page_tree import parse_page
from paperkite.llm.tree_matching import Slot, merge_outline, prune_leaves
from paperkite.llm.url_filter import url_host
from paperkite.llm.words import (
    compute_minhash_signatures,
    build_shingle_sets,
    tokenize_on_whitespace,
)
from paperkite.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    repartition_for_parallelism,
)
from paperkite.session import keeping_only_result, materialize, with_defaults

# A slot is recurring if at least this fraction of its text, by length, also appears on other pages.
MIN_RECURRENCE_RATIO = 0.8
# Shorter shingles recur by chance on a large host, flagging all its later pages as near-duplicates.
SHINGLE_WORDS = 5
_NUM_MINHASHES = 15

_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_PARSED_SCHEMA = (
    "page_id long, url string, host long, outline string, leaves array<int>, texts array<string>,"
    " distinct_places array<int>"
)
_OUTLINE_SCHEMA = "host long, layout long, page_id long, outline string"
_FACTS_SCHEMA = "facts array<struct<slot: long, furniture: boolean, needed: int>>"
_ALIGNED_SCHEMA = (
    "host long, cohort long, page_id long, outline string, slots array<long>,"
    " members array<struct<layout: long, leaves: array<int>>>"
)


@dataclass(frozen=True)
class WrapperSettings:
    """Per-task limits for wrapper induction.

    A task aligns about ``cohort_size`` outlines or wrappers and keeps the ``wrapper_slots`` most
    frequently filled slots. Blocks in pruned slots are still classified over the whole host,
    grouped by their path of tags and names.
    """

    cohort_size: int = 64
    wrapper_slots: int = 2_000

    def __post_init__(self) -> None:
        if self.cohort_size < 2 or self.wrapper_slots < 0:
            raise ValueError(f"impossible settings: {self}")


def extract_main_text(
    pages: DataFrame, settings: WrapperSettings = WrapperSettings()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, the main ``text`` of its ``html``, and block counts.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. ``n_blocks`` counts all blocks of the page and ``n_template_blocks`` those
    classified as template. Pages are never truncated by length or depth. A host with a single page
    has no template, so all its slots are variable. Null or empty HTML yields an empty text, and
    pages without a host are treated as one site. Duplicate rows and copies of a page keep their
    text. Null ids pass through, other columns are ignored, and an empty input yields no rows.
    """
    url = F.col("url").cast("string")
    pages = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.xxhash64(url_host(url)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    hash_keys = {
        "layout": F.xxhash64("host", "outline"),
        "content": F.xxhash64("host", "outline", "leaves", "texts"),
    }
    with with_defaults(pages.sparkSession, _ZSTD_PARQUET_CONF):
        parsed = materialize(
            map_batches(pages, _parse_pages, _PARSED_SCHEMA).withColumns(hash_keys)
        )
    classified = _join_layout_values(
        parsed, _classify_leaves(parsed, settings), "fates"
    )
    content, template = (
        _filter_texts_by_label(F.col("fates"), F.lit(label))
        for label in (CONTENT, TEMPLATE)
    )
    return classified.select(
        "page_id",
        "url",
        F.array_join(content, "\n\n").alias("text"),
        F.size("texts").cast("long").alias("n_blocks"),
        F.size(template).cast("long").alias("n_template_blocks"),
    )


def _parse_pages(batch: pa.RecordBatch) -> dict:
    """Parse each page into its outline and the text and leaf index of each block."""
    parsed = {"outline": [], "leaves": [], "texts": [], "distinct_places": []}
    for html in batch["html"].to_pylist():
        outline, texts = parse_page(html)
        leaf_indices = [0] * len(texts)
        for leaf_index, leaf in enumerate(outline.leaves()):
            for block_index in leaf.fills:
                leaf_indices[block_index] = leaf_index
        parsed["outline"].append(json.dumps(outline.shape(), separators=(",", ":")))
        parsed["leaves"].append(leaf_indices)
        parsed["texts"].append(texts)
        parsed["distinct_places"].append(
            list(dict(zip(zip(leaf_indices, texts), count())).values())
        )
    return {name: batch[name] for name in ("page_id", "url", "host")} | parsed


def _take_at_indices(array_column: str, indices: Column) -> Column:
    return F.transform(indices, lambda index: F.col(array_column)[index])


def _filter_texts_by_label(labels: Column, target: Column) -> Column:
    """Return the elements of a page's ``texts`` whose label equals ``target``."""
    return F.array_compact(
        F.zip_with("texts", labels, lambda text, label: F.when(label == target, text))
    )


def _materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and broadcast it if it has few rows."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def _join_layout_values(pages: DataFrame, layouts: DataFrame, column: str) -> DataFrame:
    """Join pages to their layouts and map the per-leaf values in ``column`` onto their blocks."""
    (size,) = layouts.agg(F.sum(F.size(column) + 1)).first()
    joined = skew_aware_join(
        pages, broadcast_if_small(layouts.select("layout", column), size or 0), "layout"
    )
    return joined.withColumn(column, _take_at_indices(column, F.col("leaves")))


@keeping_only_result
def _classify_leaves(parsed: DataFrame, settings: WrapperSettings) -> DataFrame:
    """Return the leaf labels (``fates``) of each ``layout``, based on all pages of its host."""
    layouts = _assign_host_slots(parsed, settings)
    occurrences = materialize(_build_slot_occurrences(parsed, layouts))
    slot_stats = _materialize_and_broadcast_if_small(
        _aggregate_slot_evidence(occurrences)
    )
    non_boilerplate = occurrences.where("not furniture")
    with_stats = skew_aware_join(non_boilerplate, slot_stats.drop("length"), "slot")
    candidates = with_stats.where("recurring and pages >= needed").select("page")
    if not candidates.isEmpty():
        near_duplicates = _materialize_and_broadcast_if_small(
            _versions(parsed, layouts, non_boilerplate, candidates)
        )
        deduped_stats = _aggregate_slot_evidence(
            occurrences.join(near_duplicates, "page", "anti")
        ).drop("length")
        slot_stats = slot_stats.select("slot", "length").join(
            deduped_stats, "slot", "left"
        )
    leaves = layouts.select("layout", F.posexplode("slots.slot").alias("leaf", "slot"))
    sorted_stats = F.sort_array(F.collect_list(F.struct("leaf", *SlotStats._fields)))
    layout_stats = (
        skew_aware_join(leaves, slot_stats, "slot")
        .groupBy("layout")
        .agg(sorted_stats.alias("seen"))
    )

    def classify_batch(batch: pa.RecordBatch) -> dict:
        labels = [
            Layout(json.loads(outline)).fates(
                [SlotStats(*list(x.values())[1:]) for x in leaf_stats]
            )
            for outline, leaf_stats in zip(
                batch["outline"].to_pylist(), batch["seen"].to_pylist()
            )
        ]
        return {"layout": batch["layout"], "fates": labels}

    joined = repartition_for_parallelism(
        layouts.select("layout", "outline"), "layout"
    ).join(layout_stats, "layout")
    return map_batches(joined, classify_batch, "layout long, fates array<int>")


def _build_slot_occurrences(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per distinct ``text`` hash in each slot of each deduplicated ``page``."""
    distinct_indices = F.col("distinct_places")
    blocks = F.transform(
        _take_at_indices("texts", distinct_indices),
        lambda text: F.struct(
            F.xxhash64(text).alias("text"), F.length(text).alias("length")
        ),
    )
    distinct_pages = (
        parsed.withColumns(
            {"blocks": blocks, "leaves": _take_at_indices("leaves", distinct_indices)}
        )
        .groupBy("content", "layout", "leaves", "blocks")
        .agg(F.min("page_id").alias("page_id"))
    )
    numbered = distinct_pages.orderBy("page_id", "content").withColumn(
        "page", F.monotonically_increasing_id()
    )
    pairs = F.arrays_zip("slots", "blocks")
    exploded = _join_layout_values(numbered, layouts, "slots").select(
        "page", "content", F.inline(pairs)
    )
    return exploded.select("page", "content", "slots.*", "blocks.*")


def _aggregate_slot_evidence(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences per ``slot`` into the fields of ``SlotStats``."""
    weighted_length = F.col("length") * F.col("count")
    repeated_length = F.sum(F.when(F.col("count") > 1, weighted_length).otherwise(0))
    text_stats = (
        occurrences.groupBy("slot", "text", "length")
        .count()
        .groupBy("slot")
        .agg(
            (repeated_length >= MIN_RECURRENCE_RATIO * F.sum(weighted_length)).alias(
                "recurring"
            ),
            F.sum(weighted_length).alias("length"),
        )
    )
    page_counts = occurrences.groupBy("slot").agg(
        F.count_distinct("page").alias("pages")
    )
    return text_stats.join(page_counts, "slot").withColumn(
        "length", F.col("length") / F.col("pages")
    )


@keeping_only_result
def _assign_host_slots(parsed: DataFrame, settings: WrapperSettings) -> DataFrame:
    """Return each ``layout`` and ``outline`` with the host-wide ``slots`` its leaves align to."""
    distinct_layouts = parsed.groupBy("host", "layout", "outline").agg(
        F.min("page_id").alias("page_id")
    )
    outlines = pages = materialize(
        map_batches(
            distinct_layouts, _add_leaf_features, f"{_OUTLINE_SCHEMA}, {_FACTS_SCHEMA}"
        )
    )

    def align_cohorts(batches: Batches) -> Iterator[list[dict]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (host, cohort), members in groupby(rows, itemgetter("host", "cohort")):
            yield [
                {"host": host, "cohort": cohort}
                | _align_outlines(host, members, settings.wrapper_slots)
            ]

    levels, pending_hosts = [], True
    while pending_hosts:
        num_cohorts = F.ceil(F.count("*") / settings.cohort_size).alias("cohorts")
        large_hosts = outlines.groupBy("host").agg(num_cohorts).where("cohorts > 1")
        pending_hosts = large_hosts.count()
        with_counts = skew_aware_join(
            outlines.drop("facts"),
            broadcast_if_small(large_hosts, pending_hosts),
            "host",
        )
        salt = F.pmod("layout", F.coalesce("cohorts", F.lit(1)))
        partitioned = repartition_for_parallelism(
            with_counts.withColumn("cohort", salt), "host", "cohort"
        )
        ordered = partitioned.sortWithinPartitions(
            "host", "cohort", "page_id", "outline"
        )
        aligned = materialize(map_partitions(ordered, align_cohorts, _ALIGNED_SCHEMA))
        levels.append(aligned.withColumn("layout", F.xxhash64("host", "cohort")))
        outlines = levels[-1].select("host", "layout", "outline", "page_id")

    def propagate_slots(wrappers: DataFrame) -> DataFrame:
        def resolve_member_slots(member: Column) -> Column:
            slots = _take_at_indices("slots", member["leaves"])
            return F.struct(member["layout"].alias("layout"), slots.alias("slots"))

        return wrappers.select(F.inline(F.transform("members", resolve_member_slots)))

    def set_slot_with_path_fallback(features: Column, slot: Column) -> Column:
        return features.withField(
            "slot", F.coalesce(slot, F.xxhash64("host", features["slot"]))
        )

    layouts = propagate_slots(levels.pop())
    for level in reversed(levels):
        layouts = propagate_slots(
            level.select("layout", "members").join(layouts, "layout")
        )
    slots = F.zip_with("facts", "slots", set_slot_with_path_fallback).alias("slots")
    return pages.join(layouts, "layout").select("layout", "outline", slots)


def _add_leaf_features(batch: pa.RecordBatch) -> dict:
    """Add each outline's markup-derived leaf features, using leaf paths as provisional slot ids."""

    def extract_features(layout: Layout) -> list[tuple]:
        leaves = zip(layout.paths(), layout.leaves)
        return [
            (path, layout.is_furniture(leaf), layout.witnesses_needed(leaf))
            for path, leaf in leaves
        ]

    layouts = (Layout(json.loads(outline)) for outline in batch["outline"].to_pylist())
    return dict(
        zip(batch.column_names, batch.columns),
        facts=list(map(extract_features, layouts)),
    )


def _align_outlines(host: int, rows: Iterable[dict], max_slots: int) -> dict:
    """Merge outlines into one wrapper and map each leaf to its wrapper slot, or None if pruned."""
    wrapper, members, page_ids = Slot(""), [], []
    for member_index, row in enumerate(rows):
        leaf_counter = count()
        merge_outline(
            wrapper,
            Slot.of(
                json.loads(row["outline"]), ((member_index, i) for i in leaf_counter)
            ),
        )
        members.append({"layout": row["layout"], "leaves": [None] * next(leaf_counter)})
        page_ids.append(row["page_id"])
    prune_leaves(wrapper, max_slots)
    leaves = wrapper.leaves()
    for slot_index, leaf in enumerate(leaves):
        for member_index, leaf_index in leaf.fills:
            members[member_index]["leaves"][leaf_index] = slot_index
    # Slot ids are offsets from the host's hash, which is halved to avoid overflow.
    slots = [host // 2 + slot_index for slot_index in range(len(leaves))]
    outline = json.dumps(wrapper.shape(), separators=(",", ":"))
    return {
        "page_id": page_ids[0],
        "outline": outline,
        "members": members,
        "slots": slots,
    }


def _versions(
    parsed: DataFrame,
    layouts: DataFrame,
    non_boilerplate: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Return each candidate ``page`` that is a near-duplicate of earlier pages.

    Such pages would make article text look like template. A page's article is taken from whichever
    of its slots holds the most distinct text across the site. The page is a near-duplicate if most
    of the article's MinHash values already occur in that slot on earlier pages.
    """
    distinct_texts = non_boilerplate.select("slot", "text", "length").distinct()
    slot_sizes = _materialize_and_broadcast_if_small(
        distinct_texts.groupBy("slot").agg(F.sum("length").alias("size"))
    )
    body_slots = _materialize_and_broadcast_if_small(
        skew_aware_join(non_boilerplate, slot_sizes, "slot")
        .groupBy("page", "content")
        .agg(F.max(F.struct("size", "slot"))["slot"].alias("body"))
        .join(candidates, "page", "semi")
    )
    pages = _join_layout_values(
        skew_aware_join(parsed, body_slots, "content", "inner"), layouts, "slots"
    )
    body_texts = _filter_texts_by_label(F.col("slots.slot"), F.col("body"))

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles = build_shingle_sets(
            tokenize_on_whitespace(batch["text"]), SHINGLE_WORDS
        )
        lengths = np.full(len(shingles), _NUM_MINHASHES)
        signatures = to_list_array(
            compute_minhash_signatures(shingles, _NUM_MINHASHES).ravel(), lengths
        )
        return {"page": batch["page"], "body": batch["body"], "phrases": signatures}

    articles = pages.select("page", "body", F.array_join(body_texts, " ").alias("text"))
    originals = (
        map_batches(
            articles, compute_signatures, "page long, body long, phrases array<long>"
        )
        .select("page", "body", F.explode("phrases").alias("phrase"))
        .groupBy(F.xxhash64("body", "phrase"))
        .agg(F.min("page").alias("page"))
        .groupBy("page")
        .count()
        .where(2 * F.col("count") > _NUM_MINHASHES)
    )
    return candidates.distinct().join(originals, "page", "anti")
