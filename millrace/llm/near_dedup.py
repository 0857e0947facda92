"""Classes of near copies, from banded DartMinHash signatures and exact verification.

1. Equal texts become one node. Nodes that agree in a band of their signatures share a bucket.
2. Every node is compared with the hub of each of its buckets: the member whose own buckets are fullest, and which
   therefore lies nearest the middle of its group. However large a group of near copies is, that takes a few
   comparisons per member and nearly always connects it.
3. What remains are buckets whose other nodes still lie in different classes: texts that quote the same passage,
   or fill in the same template. Among these, two texts can match only if their rarest common shingle comes early
   in both (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). That rules
   out the passage or template itself, and only texts that meet in such a shingle are compared.

So every pair that shares a bucket is verified, already connected, or proven too far apart. No bucket is capped,
and no list of pairs is ever made.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import carry, column, restore_columns, text_or_empty
from millrace.llm.sieve import BloomFilter
from millrace.llm.similarity import SimilarityConfig, find_similar_edges
from millrace.operators.components import connected_components, relabel
from millrace.operators.ranking import top_n_per_group
from millrace.plans.joins import lookup_join
from millrace.storage import Stored, materialize, materialize_with_metrics


def mark_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `class_id`, `class_size` and `kept` for the classes that chains of similar texts form.

    `class_id` is the smallest id in the class, and that document is the one `kept`. A text shorter than a shingle
    is similar only to texts of the same words; null, empty and blank texts form one class. Rows that repeat one
    another all count in `class_size`, and share their verdict.

    Every row is returned, so an empty table stays empty. An added column replaces any of the same name.
    """
    rows, classes = _cluster_documents(docs, similarity, doc_id, text)
    class_id = F.when(F.isnull("class_size"), F.col("id")).otherwise(F.col("class_id"))
    return restore_columns(
        lookup_join(rows, classes, ["digest"]),
        docs,
        class_id=class_id,
        class_size=F.coalesce("class_size", F.lit(1)),
        kept=F.col("id").eqNullSafe(class_id),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row of each class, the one with the smallest id, with its own columns. A repeated row stays once.

    Rows are shuffled once at most, and each task sends on only one row of equal texts.
    """
    rows, classes = _cluster_documents(docs, similarity, doc_id, text)
    suspects, alone = BloomFilter(classes.rows, F.col("digest")).split(
        rows, F.col("digest")
    )
    distinct = top_n_per_group(suspects, ["digest"], [F.asc_nulls_last("id")], 1)
    firsts = distinct.join(classes.rows, "digest", "left").filter(
        F.coalesce("is_first", F.lit(True))
    )
    return restore_columns(alone, docs).union(restore_columns(firsts, docs))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> tuple[DataFrame, Stored]:
    """The carried rows with `id` and `digest`, and a table of the digests that are in a class of several rows.

    That table has the `class_id`, the `class_size`, and whether the digest `is_first`: that of the row which stays.
    """
    rows = carry(
        docs,
        id=column(doc_id),
        text=text_or_empty(text),
        digest=_digest(text_or_empty(text)),
    )
    sketched = rows.select(
        "id", "digest", similarity.sketch(F.col("text")).alias("sketch")
    )
    distinct = sketched.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    numbered = distinct.withColumn("node", F.monotonically_increasing_id())
    nodes = materialize(numbered.select("node", "digest", "id", "copies", "sketch.*"))

    crowded = _find_shared_buckets(nodes)
    texts = _fetch_texts(rows, nodes.join(crowded.select("node").distinct(), "node"))

    stars = crowded.select(F.col("hub").alias("group"), "node").distinct()
    stars = stars.withColumns(
        {"label": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )
    labels = materialize_with_metrics(
        connected_components(find_similar_edges(stars, texts, similarity))
    )

    spokes = crowded.filter((F.col("size") > 2) & (F.col("node") != F.col("hub")))
    spokes = relabel(
        spokes.select("bucket", "node", F.col("node").alias("label")), "label", labels
    )
    members = relabel(
        nodes.select("digest", "id", "copies", F.col("node").alias("label")),
        "label",
        labels,
    )
    if (links := _find_remaining_edges(spokes, texts, similarity)) is not None:
        members = relabel(members, "label", connected_components(links))

    first = F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "digest")).alias(
        "first"
    )
    classes = (
        members.groupBy("label")
        .agg(first, F.sum("copies").alias("class_size"))
        .filter(F.col("class_size") > 1)
    )
    classified = lookup_join(
        members.select("label", "digest"), classes, ["label"], "inner"
    ).select(
        "digest",
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.col("digest") == F.col("first.digest")).alias("is_first"),
    )
    return rows.drop("text"), materialize_with_metrics(classified)


def _digest(text: Column) -> Column:
    # If the digest could be null, a join on it would hash every text a second time to rule that out.
    return F.coalesce(F.substring(F.unhex(F.sha2(text, 256)), 1, 16), F.lit(b""))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """The `bucket`, its `size` and its `hub` for each `node` in a bucket of several."""
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    company = F.sum("size").over(Window.partitionBy("node"))
    shared = materialize(
        lookup_join(placed, sizes, ["bucket"], "inner").withColumn("company", company)
    )
    hubs = shared.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return materialize(lookup_join(shared, hubs, ["bucket"]))


def _fetch_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The `weight` and `text` of each wanted `node`. The rest of the corpus is passed over without a shuffle.

    Equal texts are merged first, so the join meets no hot key and needs no further shuffle of texts.
    """
    wanted = materialize(wanted.select("digest", "node", "weight"))
    likely, _ = BloomFilter(wanted, F.col("digest")).split(
        rows.select("digest", "text"), F.col("digest")
    )
    return materialize(
        likely.dropDuplicates(["digest"]).join(wanted, "digest").drop("digest")
    )


def _find_remaining_edges(
    spokes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Links between the labels of similar `spokes` (`bucket`, `node`, `label`); None if there can be none."""
    unsettled = materialize_with_metrics(_filter_multi_label_keys(spokes, "bucket"))
    if not unsettled.count:
        return None
    suspects = texts.join(unsettled.rows.select("node", "label").distinct(), "node")
    shingles = materialize(
        suspects.select(
            "node", "label", "weight", similarity.shingles(F.col("text")).alias("all")
        )
    )
    prefixes = materialize_with_metrics(
        _select_prefix_shingles(
            shingles.select("node", "label", "weight", F.inline("all")),
            similarity.threshold,
        )
    )
    if not prefixes.count:
        return None
    entries = materialize_with_metrics(_build_comparison_groups(prefixes.rows))
    sides = F.when(F.col("is_stray"), F.lit([False, True])).otherwise(F.lit([False]))
    both_sides = entries.rows.select(
        "group", "node", "label", F.explode(sides).alias("is_probe")
    )
    return find_similar_edges(both_sides, texts, similarity) if entries.count else None


def _filter_multi_label_keys(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` occurs under more than one `label`, with the key's `frequency`."""
    is_contested = (F.min("label") != F.max("label")).alias("is_contested")
    keys = rows.groupBy(key).agg(is_contested, F.count("*").alias("frequency"))
    return lookup_join(
        rows, keys.filter("is_contested").drop("is_contested"), [key], "inner"
    )


def _select_prefix_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Each node's shingles that can be the rarest one which it has in common with a similar node of another class.

    The two then share no more than that shingle and the commoner ones, which is enough only for partners up to
    the weight `heaviest`.
    """
    commonest_first = Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    rest = F.sum("times").over(
        commonest_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = _filter_multi_label_keys(shingles, "shingle").withColumn("rest", rest)
    ranked = ranked.filter(F.col("rest") / F.col("weight") >= threshold)
    heaviest = F.ceil(F.col("rest") * (1 + threshold) / threshold) - F.col("weight")
    return ranked.select(
        "shingle", "node", "label", "weight", heaviest.alias("heaviest")
    )


def _build_comparison_groups(prefixes: DataFrame) -> DataFrame:
    """Groups of nodes in which every stray has to be compared with all others.

    A shingle's strays are its nodes outside its largest class, which needs no comparison with itself. Shingles
    with the same first stray form one group, so nodes that meet in many shingles are seldom compared twice.
    """
    classes = prefixes.groupBy("shingle", "label").count().groupBy("shingle")
    largest = classes.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("classes"),
    )
    sided = lookup_join(
        prefixes, largest.filter(F.col("classes") > 1), ["shingle"], "inner"
    )
    is_stray = F.col("label") != F.col("largest")

    def extremes(among: Column) -> Column:
        weight, heaviest = (
            F.when(among, F.col(name)) for name in ("weight", "heaviest")
        )
        return F.struct(
            F.min(weight).alias("weight"), F.max(heaviest).alias("heaviest")
        )

    first_stray = F.min(F.when(is_stray, F.col("node"))).alias("group")
    bounds = sided.groupBy("shingle").agg(
        first_stray,
        extremes(is_stray).alias("strays"),
        extremes(F.lit(True)).alias("all"),
    )
    partners = F.when(is_stray, F.col("all")).otherwise(F.col("strays"))
    may_match = (partners["weight"] <= F.col("heaviest")) & (
        F.col("weight") <= partners["heaviest"]
    )
    contenders = lookup_join(sided, bounds, ["shingle"], "inner").filter(may_match)
    return contenders.groupBy("group", "node", "label").agg(
        F.max(is_stray).alias("is_stray")
    )
