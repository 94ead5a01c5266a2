"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

Two similar sets must share a shingle in their *prefixes*, the rarest few shingles of each. Sets
with the same size and prefix pass or fail the same filters, so they are collapsed into a *group*.
Group pairs are filtered first, and only then expanded into their members and verified (Bouros, Ge
and Mamoulis, "Spatio-textual similarity joins", 2012).

A cluster of m near duplicates has O(m^2) edges, but only O(m) are needed to connect it, so the join
runs in two passes. The first compares each group only with the leading groups of its prefix
shingles, which connects nearly all of a cluster. The second checks every remaining pair that could
still merge two components. No edge that affects connectivity is lost, and candidates are not capped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.batches import document_key
from candlemill.llm.shingle_order import build_shingle_profiles
from candlemill.llm.workspace import Workspace
from candlemill.operators.components import find_connected_components
from candlemill.operators.skew import salted_join


def near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each document becomes the
    set of its distinct ``width``-word shingles, or a single shingle if it has fewer words. Shingles
    are compared by 64-bit hash. Two documents match if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the minimum id in the connected component. A text with no
    words matches nothing. Rows with a null id are matched like any other, but ``component_id`` is
    null only if every id in the component is null.
    """
    doc_keys = docs.select(document_key().alias("document"))
    return doc_keys.join(_assign_components(docs, width, threshold), "document").select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    Rows with the same id and text count as one document, even if they have no words.
    """
    components = _assign_components(docs, width, threshold)
    leaders = components.filter(col("document") == col("leader")).select(
        components.leader.alias("_key")
    )
    leader_docs = docs.withColumn("_key", document_key()).join(
        leaders, "_key", "left_semi"
    )
    return leader_docs.dropDuplicates(["_key"]).drop("_key")


def _assign_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``document`` with its ``size`` and ``leader``, its component's minimum key."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    with Workspace(docs.sparkSession) as workspace:
        profiles = workspace.store(
            build_shingle_profiles(docs, width, share), "shingles"
        )
        candidates = profiles.filter(col("digest").isNotNull())
        sets = workspace.store(_deduplicate_sets(candidates, share), "sets")
        postings = workspace.store(_build_group_postings(sets), "prefixes")

        initial_pairs = workspace.store(
            _pairs_with_leading_groups(sets, postings, share), "pairs"
        )
        roots = find_connected_components(_verified(initial_pairs, sets, share))
        members = workspace.store(
            _with_component_roots(sets, roots).select("set", "group", "root"), "members"
        )
        remaining_pairs = workspace.store(
            _cross_component_pairs(members, postings, share, workspace), "pairs"
        )
        if not remaining_pairs.isEmpty():
            roots = find_connected_components(
                roots.union(_verified(remaining_pairs, sets, share))
            )

        set_roots = workspace.store(
            _with_component_roots(sets, roots).select("digest", "least", "root"),
            "placed",
        )
        leaders = set_roots.groupBy("root").agg(F.min("least").alias("leader"))
        set_leaders = salted_join(set_roots, leaders, ["root"], by="digest").select(
            "digest", "leader"
        )
        assigned = salted_join(candidates, set_leaders, ["digest"], by="document")
        singletons = profiles.filter(col("digest").isNull()).withColumn(
            "leader", col("document")
        )
        return workspace.keep(
            assigned.unionByName(singletons).select("document", "size", "leader"),
            "leaders",
        )


def _deduplicate_sets(profiles: DataFrame, share: Fraction) -> DataFrame:
    """Deduplicate identical shingle sets and assign each a ``set`` id, ``prefix`` and ``group``.

    Shingles unique to one document are the rarest. They count toward the prefix length but can
    never match, so they are omitted from it, and texts that differ only in them share a group.
    """
    first_values = (
        first(name).alias(name) for name in ("size", "shared", "typicality")
    )
    sets = profiles.groupBy("digest").agg(
        F.min("document").alias("least"), *first_values
    )
    min_overlap = expr(f"(size * {share.numerator} - 1) div {share.denominator} + 1")
    sets = sets.withColumn(
        "prefix", F.slice("shared", 1, size("shared") - min_overlap + 1)
    )
    id_columns = {
        "group": xxhash64("size", "prefix"),
        "set": monotonically_increasing_id(),
    }
    return sets.withColumns(id_columns)


def _build_group_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``rest`` is the number of shingles from that one to the end of the set, inclusive.
    """
    groups = sets.groupBy(
        "group", "size", "prefix", size("shared").alias("shared")
    ).agg(F.min("set").alias("head"), F.max("typicality").alias("typicality"))
    return groups.select("*", posexplode("prefix").alias("place", "shingle")).select(
        *("shingle", "group", "head", "size", "typicality"),
        (col("shared") - col("place")).cast("long").alias("rest"),
        get("prefix", col("place") - 1).alias("before"),
    )


def _pairs_with_leading_groups(
    sets: DataFrame, postings: DataFrame, share: Fraction
) -> DataFrame:
    """Pair each set with the ``head`` of its own group and of its prefix shingles' leading groups.

    Each shingle has two leading groups: the one with the highest ``typicality``, which likely
    contains the cluster's original document, and one chosen pseudorandomly by group hash.
    """
    group_info = struct("head", "size", "rest")
    most_typical = max_by(group_info, struct("typicality", "group"))
    leader_pair = array(most_typical, max_by(group_info, "group"))
    leading_groups = postings.groupBy("shingle").agg(
        leader_pair.alias("two"), count("*").alias("groups")
    )
    joined = salted_join(
        postings, leading_groups.filter(col("groups") > 1), ["shingle"], by="group"
    )
    candidates = joined.withColumn("other", explode("two")).filter(
        _passes_candidate_filters(share)
    )
    heads = (
        candidates.select("group", "other.head")
        .union(postings.select("group", "head"))
        .distinct()
    )
    return _distinct_pairs(salted_join(sets, heads, ["group"], by="set"), "set", "head")


def _cross_component_pairs(
    members: DataFrame, postings: DataFrame, share: Fraction, workspace: Workspace
) -> DataFrame:
    """Return all pairs of sets in different components whose groups pass the candidate filters."""
    common_root = when(F.min("root") == F.max("root"), F.min("root")).alias("root")
    with_root = postings.join(members.groupBy("group").agg(common_root), "group")
    postings = workspace.store(with_root.drop("head", "typicality"), "prefixes")

    # Groups in a shingle's largest component are already connected, so exclude them from one side.
    sizes = postings.groupBy("shingle", "root").count()
    largest = sizes.groupBy("shingle").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    with_largest = salted_join(postings, largest, ["shingle"], by="group")
    outside_largest = with_largest.filter(_differs_or_null("root", "main"))
    other = struct("group", "root", "size", "rest", "before").alias("other")
    joined = salted_join(
        postings, outside_largest.select("shingle", other), ["shingle"], by="group"
    )
    # Groups that also share the preceding shingle were already paired on that shingle.
    is_new = _differs_or_null("root", "other.root") & _differs_or_null(
        "before", "other.before"
    )
    group_pairs = _normalize_pairs(
        joined.filter(is_new & _passes_candidate_filters(share)), "group", "other.group"
    ).distinct()

    group_roots = members.select("group", "root").distinct().toDF("b", "b_root")
    with_b_roots = salted_join(group_roots, group_pairs, ["b"], by="b_root")
    with_a_sets = salted_join(
        members.toDF("a_set", "a", "a_root"), with_b_roots, ["a"], by="a_set"
    )
    cross_component = with_a_sets.filter(col("a_root") != col("b_root"))
    set_pairs = salted_join(
        members.toDF("b_set", "b", "b_root"),
        cross_component,
        ["b", "b_root"],
        by="b_set",
    )
    return _distinct_pairs(set_pairs, "a_set", "b_set")


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the candidate pairs whose Jaccard similarity is at least ``share``.

    Each side is joined separately, since either may be a hot key.
    """

    def with_set(side: str, other_side: str) -> DataFrame:
        names = side, f"{side}_size", f"{side}_shared"
        side_sets = sets.select("set", "size", "shared").toDF(*names)
        return salted_join(pairs, side_sets, [side], by=other_side)

    joined = with_set("a", "b").join(with_set("b", "a"), ["a", "b"])
    overlap = size(array_intersect("a_shared", "b_shared")).cast("long")
    return joined.filter(
        _meets_threshold(overlap, col("a_size") + col("b_size"), share)
    ).select("a", "b")


def _passes_candidate_filters(share: Fraction) -> Column:
    """Check the length and positional filters at the first shingle a posting shares with ``other``."""
    return _meets_threshold(
        least("rest", "other.rest"), col("size") + col("other.size"), share
    )


def _meets_threshold(overlap: Column, total_size: Column, share: Fraction) -> Column:
    return (
        overlap * (share.numerator + share.denominator) >= total_size * share.numerator
    )


def _differs_or_null(left: str, right: str) -> Column:
    """Return true if the columns differ or either is null."""
    return coalesce(col(left) != col(right), lit(True))


def _with_component_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set"), "set", "left")
    return joined.withColumn("root", coalesce("root", "set"))


def _normalize_pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    return rows.select(least(left, right).alias("a"), greatest(left, right).alias("b"))


def _distinct_pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    return _normalize_pairs(
        rows.filter(col(left) != col(right)), left, right
    ).distinct()
