"""Near-duplicate document clustering using MinHash LSH.

Documents that share a signature band fall into the same *bucket*. A skewed bucket may hold a third
of the corpus, so its pairs are never materialized. Only the connected components are needed, and
they are computed in three steps:

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Assign each remaining document to a *family*, keyed by the smallest id it shares a bucket with.
   Split each family into slightly overlapping tiles of bounded size and link each tile
   independently. This takes linear time and connects nearly every group.
3. Resolve buckets that still span components exhaustively: compare every document outside the
   largest component there with all the others, tile by tile. Signatures are compared first, so full
   shingle sets are shuffled only for the documents that pass.

No pair that shares a bucket is lost, and every edge is verified on the full shingle sets.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from lanewatch.llm.components import connected_components
from lanewatch.llm.groups import (
    find_duplicate_key_rows,
    salted_join,
    with_group_aggregates,
)
from lanewatch.llm.minhash import MinHash
from lanewatch.llm.rows import select_id_and_text, deduplicate_by_id, exclude_documents
from lanewatch.llm.tasks import Columns, map_cells, map_texts
from lanewatch.operators.frames import aggregate, derive, project
from lanewatch.workspace import (
    checkpoint,
    scratch_scope,
    scratch_table,
    write_scratch_table_with_metrics,
)

# Mean weight per tile. A document's weight is 1, plus 1 per SHINGLES_PER_WEIGHT shingles.
QUICK_TILE_WEIGHT = 64
EXHAUSTIVE_TILE_WEIGHT = 128
SHINGLES_PER_WEIGHT = 8192

# Child tiles per parent in step 2. Each replicates 1 in _FAN_IN of its documents to the parent.
_FAN_IN = 8

_WEIGHT_EXPR = f"(1 + n_shingles DIV {SHINGLES_PER_WEIGHT})"
_CELL_KEYS = ["family", "cell"]
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, signature binary"
)


def _tile_id(n_tiles: str) -> str:
    return f"pmod(xxhash64(doc_id, family), {n_tiles})"


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return derive(joined, component="coalesce(component, doc_id)")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to its ``original``, the smallest doc_id with the same shingle set."""
    digests = sketches.where("n_shingles > 0").select("doc_id", "digest")
    duplicates = find_duplicate_key_rows(digests, "digest", original="min(doc_id)")
    return duplicates.where("doc_id != original").select("doc_id", "original")


def _bucket_members(sketches: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with each bucket's smallest id as ``leader``."""
    originals = sketches.where("n_shingles > 0").join(duplicates, "doc_id", "left_anti")
    members = project(
        originals, "doc_id", weight=_WEIGHT_EXPR, bucket="explode(buckets)"
    )
    return find_duplicate_key_rows(members, "bucket", leader="min(doc_id)")


def _compute_shingle_sets(
    texts: DataFrame, wanted: DataFrame, hasher: MinHash
) -> DataFrame:
    """Recompute shingles for ``wanted`` documents. Storing them all would double the data size."""

    def shingle_batch(docs: pa.RecordBatch) -> Columns:
        shingles = [hashes.tobytes() for hashes in hasher.shingle_sets(docs["text"])]
        return {
            "doc_id": docs["doc_id"],
            "signature": docs["signature"],
            "shingles": shingles,
        }

    return map_texts(
        texts.join(wanted, "doc_id"),
        "doc_id long, signature binary, shingles binary",
        shingle_batch,
    )


def _build_first_pass_cells(members: DataFrame) -> DataFrame:
    """Build the cells for step 2. A bucket leader is in both its own family and its leader's."""
    docs = aggregate(
        members,
        ["doc_id", "weight"],
        nearest="min(leader)",
        leads="bool_or(leader = doc_id)",
    )
    families_expr = "array_distinct(array(nearest, IF(leads, doc_id, nearest)))"
    family_members = project(
        docs, "doc_id", "weight", family=f"explode({families_expr})"
    )
    with_totals = with_group_aggregates(
        family_members, ["family"], "doc_id", total="sum(weight)"
    )
    tiled = derive(with_totals, tile=_tile_id(f"ceil(total / {QUICK_TILE_WEIGHT})"))
    overlap_tile_expr = (
        f"IF(pmod(xxhash64(doc_id), {_FAN_IN}) = 0, tile DIV {_FAN_IN}, tile)"
    )
    return project(
        tiled,
        "doc_id",
        "family",
        cell=f"explode(array_distinct(array(tile, {overlap_tile_expr})))",
        component="doc_id",
        probes="true",
        is_probed="true",
    )


def _find_unresolved_families(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that span components, with the smallest component as family."""
    labelled = _with_component(members, components)
    spans = with_group_aggregates(
        labelled, ["bucket"], "doc_id", family="min(component)", last="max(component)"
    )
    return (
        spans.where("family < last")
        .select("family", "doc_id", "component", "weight")
        .distinct()
    )


def _build_exhaustive_cells(families: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build the cells for step 3: all tile pairs in a family, except within its largest component.

    The first tile's documents probe the second's. They also probe each other in the cell that pairs
    their tile with the next. The largest component's tiles come last, so that cell always exists.
    """
    sizes = with_group_aggregates(
        families, ["family", "component"], "doc_id", size="sum(weight)"
    )
    with_totals = with_group_aggregates(
        sizes,
        ["family"],
        "doc_id",
        total="sum(weight)",
        largest="max(struct(size, component))",
    )
    with_tile_counts = derive(
        with_totals,
        is_inside="component = largest.component",
        n_inside=f"ceil(largest.size / {EXHAUSTIVE_TILE_WEIGHT})",
        n_outside=f"ceil((total - largest.size) / {EXHAUSTIVE_TILE_WEIGHT})",
    )
    tile_pairs = derive(
        with_tile_counts.join(signatures, "doc_id"),
        tile=f"IF(is_inside, n_outside + {_tile_id('n_inside')}, {_tile_id('n_outside')})",
        other="explode(sequence(0, n_outside + IF(is_inside, 0, n_inside) - 1))",
    )
    return project(
        tile_pairs.where("other != tile"),
        "doc_id",
        "family",
        "component",
        "signature",
        cell="least(tile, other) * (n_outside + n_inside) + greatest(tile, other)",
        probes="tile < other",
        is_probed="other <= tile + 1",
    )


def _filter_by_signature(cells: DataFrame, hasher: MinHash) -> DataFrame:
    """Keep the rows whose signature has a candidate match in the same cell."""
    schema = cells.drop("signature").schema.toNullable()

    def filter_cell(cell: pa.RecordBatch) -> Columns:
        mask = hasher.screen(cell)
        return {
            name: cell[name].to_numpy(zero_copy_only=False)[mask]
            for name in schema.names
        }

    return map_cells(
        cells.repartitionByRange(*_CELL_KEYS), _CELL_KEYS, schema.toDDL(), filter_cell
    )


def _find_edges(cells: DataFrame, shingles: DataFrame, hasher: MinHash) -> DataFrame:
    doc_cells = aggregate(
        cells, ["doc_id"], places="collect_list(struct(* EXCEPT (doc_id)))"
    )
    joined = doc_cells.join(shingles, "doc_id").selectExpr(
        "signature", "shingles", "inline(places)"
    )
    # Cells hold from two to hundreds of rows. Range partitioning evens out that skew, whereas hash
    # partitioning would not.
    partitioned = joined.repartitionByRange(*_CELL_KEYS)
    return map_cells(partitioned, _CELL_KEYS, "node long, component long", hasher.link)


def _cluster_distinct_documents(
    texts: DataFrame, sketches: DataFrame, duplicates: DataFrame, hasher: MinHash
) -> DataFrame:
    members = scratch_table(_bucket_members(sketches, duplicates))
    signatures = sketches.select("doc_id", "signature")
    candidates = signatures.join(members.select("doc_id").distinct(), "doc_id")
    shingles = scratch_table(_compute_shingle_sets(texts, candidates, hasher))
    components = connected_components(
        scratch_table(_find_edges(_build_first_pass_cells(members), shingles, hasher))
    )

    families, metrics = write_scratch_table_with_metrics(
        _find_unresolved_families(members, components), n_rows="count(*)"
    )
    if not metrics["n_rows"]:
        return components
    cells = _filter_by_signature(
        _build_exhaustive_cells(families, shingles.drop("shingles")), hasher
    )
    edges, metrics = write_scratch_table_with_metrics(
        _find_edges(cells, shingles, hasher), n_rows="count(*)"
    )
    return (
        connected_components(components.union(edges))
        if metrics["n_rows"]
        else components
    )


@scratch_scope()
def _compute_duplicate_groups(texts: DataFrame, hasher: MinHash) -> DataFrame:
    sketches = scratch_table(map_texts(texts, _SKETCH_SCHEMA, hasher.sketch))
    duplicates, metrics = write_scratch_table_with_metrics(
        _find_exact_duplicates(sketches), n_rows="count(*)"
    )
    original_labels = _cluster_distinct_documents(texts, sketches, duplicates, hasher)
    duplicate_labels = salted_join(
        duplicates,
        original_labels.toDF("original", "component"),
        ["original"],
        metrics["n_rows"],
        "left",
    ).selectExpr("doc_id", "coalesce(component, original)")
    labelled = _with_component(sketches, original_labels.union(duplicate_labels))
    return checkpoint(
        project(
            labelled,
            "doc_id",
            "n_shingles",
            component_id="component",
            kept="doc_id = component",
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns doc_id, n_shingles, component_id (the smallest id in its connected component) and kept.

    Text is split on whitespace, with A to Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. The false negative rate is at most
    1 in 100,000 for a pair exactly at the threshold, and lower for more similar pairs.

    A text shorter than a shingle yields one shingle, and long texts are never truncated. Null or
    wordless texts have no shingles and are never linked. Rows with a null doc_id are dropped, the
    rest are deduplicated by doc_id, and other columns are ignored. Empty input gives empty output.
    """
    hasher = MinHash.of(shingle_words, threshold, n_hashes, seed)
    return _compute_duplicate_groups(
        select_id_and_text(deduplicate_by_id(docs)), hasher
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_hashes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the one document per group that ``near_duplicate_groups`` keeps, with all columns."""
    docs = deduplicate_by_id(docs)
    groups = _compute_duplicate_groups(
        select_id_and_text(docs), MinHash.of(shingle_words, threshold, n_hashes, seed)
    )
    return exclude_documents(docs, groups.where("NOT kept"))
