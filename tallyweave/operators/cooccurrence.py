"""Tag co-occurrence, scored by the cosine similarity of the tags' owner sets.

Most owners are narrow (have few tags), so their tag pairs are counted within a partition. Pair generation for wide
owners is distributed across the cluster. The widest owners, such as a catch-all id with a large share of all tags, are
never expanded into pairs. Instead, tags with the same set of these owners are grouped into a family. The number of
these owners that two tags share depends only on their families. Within a family the least frequent tags score highest
against any tag, so only they can reach a top-k list without also sharing another owner.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nth_value,
    sqrt,
    struct,
)

from tallyweave.operators.ranking import (
    score_desc,
    amount_desc_name_asc,
    top_k,
    top_k_per_group,
)
from tallyweave.operators.tags import explode_tags
from tallyweave.plans.joins import LookupTable, join_many_to_many
from tallyweave.plans.workspace import checkpoint

# A family is a bitmask with one bit per owner. Bits are assigned widest owner first, up to this limit on families.
MOST_FAMILIES = 256
_MASK_BITS = 62
_PAIR = ["tag", "owners", "related_tag", "related_owners"]


def find_related_tags(
    rows: DataFrame, owner_col: str, k: int = 10, widest_listed: int = 256
) -> DataFrame:
    """Return each tag's `k` most similar tags as `tag`, `place`, `related_tag`, `shared` and `similarity`.

    An owner's `tags` are deduplicated across its rows. `shared` counts the owners of both tags, and similarity is
    shared / sqrt(owners of one * owners of the other). Ties at nine decimals are broken by ascending tag. Owners with
    more than `widest_listed` tags are treated as wide, which changes the query plan but not the result.
    """
    owned_df = rows.where(isnotnull(owner_col)).select(
        col(owner_col).alias("owner"), "tags"
    )
    owner_tags = checkpoint(
        explode_tags(owned_df, "owner").select("owner", "tag").distinct()
    )
    owner_counts = LookupTable(
        owner_tags.groupBy("tag").agg(count("*").alias("owners")),
        ["tag"],
        weight="owners",
    )
    owner_widths = owner_tags.groupBy("owner").agg(count("*").alias("width"))
    wide_owners = LookupTable(
        owner_widths.where(col("width") > widest_listed), ["owner"], weight="width"
    )

    pairs = _count_narrow_owner_pairs(
        owner_counts.join(wide_owners.join(owner_tags, "anti"))
    )
    if not wide_owners.table.isEmpty():
        widest_owners = top_k(
            wide_owners.table, amount_desc_name_asc("width", "owner"), _MASK_BITS
        )
        bits = broadcast(
            widest_owners.selectExpr("owner", "shiftleft(1L, place - 1) AS bit")
        )
        wide_df = (
            owner_counts.join(wide_owners.join(owner_tags, "semi"))
            .join(bits, "owner", "left")
            .fillna({"bit": 0})
        )
        pairs = _add_wide_owners(pairs, checkpoint(wide_df), k)
    scored = pairs.withColumn(
        "similarity", expr("shared / sqrt(double(owners) * related_owners)")
    )
    top_related = top_k_per_group(
        scored, ["tag"], [score_desc("similarity"), "related_tag"], k
    )
    return top_related.select("tag", "place", "related_tag", "shared", "similarity")


def _count_narrow_owner_pairs(carried: DataFrame) -> DataFrame:
    """Compute `shared` for the tag pairs of narrow owners. Each pair is counted once, then emitted in both orders."""
    tag_lists = carried.groupBy("owner").agg(
        collect_list(struct("tag", "owners")).alias("entries")
    )
    pair_counts = (
        tag_lists.selectExpr("entries", "inline(entries) AS (a, a_owners)")
        .selectExpr("a", "a_owners", "inline(entries) AS (b, b_owners)")
        .where("a < b")
        .groupBy("a", "a_owners", "b", "b_owners")
        .agg(count("*").alias("shared"))
    )
    both_orders = "stack(2, a, a_owners, b, b_owners, b, b_owners, a, a_owners)"
    return pair_counts.selectExpr(
        f"{both_orders} AS (tag, owners, related_tag, related_owners)", "shared"
    )


def _spread_pairs(carried: DataFrame) -> DataFrame:
    """Self-join to get one row per owner and tag pair, for tag lists too long to explode in one task."""
    related = carried.selectExpr(
        "owner", "tag AS related_tag", "owners AS related_owners"
    )
    return join_many_to_many(carried, related, ["owner"], "tag").selectExpr(
        *_PAIR, "1L AS shared"
    )


def _add_wide_owners(pairs: DataFrame, carried: DataFrame, k: int) -> DataFrame:
    """Add the wide owners to the counts in `pairs`, along with any new pairs that could rank in the top `k`."""
    masks = checkpoint(
        carried.groupBy("tag", "owners").agg(bit_or("bit").alias("family"))
    )
    family_mask = _select_family_mask(masks)
    members = masks.withColumn("family", col("family").bitwiseAND(family_mask)).where(
        "family != 0"
    )
    family_candidates = LookupTable(
        _select_family_candidates(members, k + 1), ["family"]
    )
    candidates = (
        pairs.unionByName(
            _spread_pairs(carried.where(col("bit").bitwiseAND(family_mask) == 0))
        )
        .unionByName(
            family_candidates.join(members).selectExpr(
                "tag", "owners", "inline(finalists)", "0L AS shared"
            )
        )
        .where("tag != related_tag")
        .groupBy(*_PAIR)
        .agg(F.sum("shared").alias("shared"))
    )
    family_lookup = LookupTable(members.select("tag", "family"), ["tag"])
    related_lookup = LookupTable(
        members.selectExpr("tag AS related_tag", "family AS related_family"),
        ["related_tag"],
    )
    with_families = related_lookup.join(
        checkpoint(family_lookup.join(checkpoint(candidates), "left")), "left"
    )
    return with_families.withColumn(
        "shared", expr("shared + coalesce(bit_count(family & related_family), 0)")
    )


def _select_family_mask(masks: DataFrame) -> int:
    """Return the bitmask covering as many of the widest owners as possible with at most `MOST_FAMILIES` families."""
    prefixes = explode(lit([(1 << n_bits) - 1 for n_bits in range(_MASK_BITS + 1)]))
    masked = (
        masks.select("family")
        .distinct()
        .withColumn("used", prefixes)
        .selectExpr("used", "family & used")
        .distinct()
    )
    return (
        masked.groupBy("used")
        .count()
        .where(col("count") <= MOST_FAMILIES)
        .agg(F.max("used"))
        .first()[0]
    )


def _select_family_candidates(members: DataFrame, k: int) -> DataFrame:
    """For each family, collect the tags that could rank in a member's top `k` on family overlap alone."""
    # Closeness is similarity * sqrt(member's owner count), and similarities 1e-9 apart can round to the same score.
    tolerance = 2e-9 * members.agg(F.max("owners")).first()[0] ** 0.5
    related = members.selectExpr(
        "family AS related_family", "tag AS related_tag", "owners AS related_owners"
    )
    rarest_tags = checkpoint(
        _prune_candidates(
            related, ["related_family"], 1 / sqrt("related_owners"), k, tolerance
        )
    )
    families = [
        family
        for (family,) in rarest_tags.select("related_family").distinct().collect()
    ]
    candidates = rarest_tags.withColumn(
        "family", explode(lit(families).cast("array<bigint>"))
    )
    closeness = expr("bit_count(family & related_family) / sqrt(related_owners)")
    return (
        _prune_candidates(
            candidates.where(closeness > 0), ["family"], closeness, k, tolerance
        )
        .groupBy("family")
        .agg(collect_list(struct("related_tag", "related_owners")).alias("finalists"))
    )


def _prune_candidates(
    tags: DataFrame, by: Sequence[str], closeness: Column, k: int, tolerance: float
) -> DataFrame:
    """Keep each group's `k` closest tags and any within `tolerance`. Among exact ties, only the first `k` can rank."""
    capped = top_k_per_group(
        tags.withColumn("closeness", closeness), [*by, "closeness"], ["related_tag"], k
    )
    kth_closeness = nth_value("closeness", k).over(
        Window.partitionBy(*by).orderBy(desc("closeness"))
    )
    pruned = capped.withColumn("limit", kth_closeness - tolerance).where(
        "limit IS NULL OR closeness >= limit"
    )
    return pruned.select(*tags.columns)
