"""Select the highest-scoring conversations from reply trees for training.

Messages have the columns `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is a root-to-leaf
path. Self-joins build jump tables (binary lifting) holding each message's ancestor 1, 2, 4, ... levels up and the score
totals along the way, so depth d takes log d iterations and no text is shuffled. Each leaf is traced to its root as a
single row, and only the selected branches are expanded into individual messages.

No tree is ever collected in one place, and rows that join to a message with very many descendants stay distributed
across tasks. Only a selected branch, which becomes one row, must fit in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    sort_array,
    struct,
)

from tallyweave.llm.scratch import store
from tallyweave.operators.ranking import top_k_per_group
from tallyweave.plans.joins import LookupTable, join_null_safe
from tallyweave.plans.workspace import checkpoint

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "leaf_id", "rank", "score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to messages whose parent is the previous turn.

    Every row is a turn, including duplicates. Ties on turn number are broken by role and text, nulls sort last, and
    rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    message_id = row_number().over(turn_window).alias("message_id")
    numbered = turns.select(col("conv_id").alias("tree_id"), message_id, "role", "text")
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
    )


def select_top_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return each tree's top branches: `tree_id`, `leaf_id`, `rank`, `score` and `turns` (`role`, `text`; root first).

    A branch's score is the mean of its message scores, ignoring null and NaN. Branches without a score rank last.
    Ties are broken by longest branch, then by smallest leaf ID.

    A message whose parent is null or missing is a root. Messages with a null ID, and those in or descended from a
    cycle, are excluded. Rows are deduplicated by (`tree_id`, `message_id`), keeping the highest score. A null `tree_id`
    is treated as its own tree, empty input produces empty output, and other columns are ignored.
    """
    content = struct(
        expr("nanvl(double(score), NULL) AS score"), "parent_id", "role", "text"
    )
    deduplicated = (
        messages.where("message_id IS NOT NULL")
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(content).alias("content"))
    )
    messages = store(deduplicated.select(*_MESSAGE_KEY, "content.*"), "messages")
    jump_tables = _build_jump_tables(messages)
    order_by = [desc_nulls_last("score"), desc("length"), "leaf_id"]
    top_branches = top_k_per_group(
        _score_branches(messages, jump_tables), ["tree_id"], order_by, per_tree, "rank"
    )
    sorted_turns = sort_array(
        collect_list(struct("height", struct("role", "text").alias("turn"))), asc=False
    )
    return (
        join_null_safe(
            _expand_branches(top_branches, jump_tables),
            messages.select(*_MESSAGE_KEY, "role", "text"),
            _MESSAGE_KEY,
        )
        .groupBy(*_BRANCH_COLUMNS)
        .agg(sorted_turns["turn"].alias("turns"))
    )


def _build_jump_tables(messages: DataFrame) -> dict[int, LookupTable]:
    """Build the jump tables, keyed by jump length in descending order.

    Each table holds the messages that start an upward path of that length, with the `ancestor` just above the path.
    `total` and `scored` are the sum and count of the path's scores. The table for the longest jump contains only
    messages that never reach a root.
    """
    base_exprs = [
        "parent_id AS ancestor",
        "coalesce(score, 0) AS total",
        "bigint(score IS NOT NULL) AS scored",
    ]
    jump_tables = [
        LookupTable(messages.selectExpr(*_MESSAGE_KEY, *base_exprs), _MESSAGE_KEY)
    ]
    previous_count = None
    row_count = jump_tables[0].table.count()
    while row_count not in (
        0,
        previous_count,
    ):  # Without cycles, the row count drops on every iteration.
        lower_halves = (
            jump_tables[-1]
            .table.dropna(subset="ancestor")
            .selectExpr(
                "tree_id",
                "message_id AS origin",
                "ancestor AS message_id",
                "total AS low_total",
                "scored AS low_scored",
            )
        )
        doubled = (
            jump_tables[-1]
            .join(lower_halves)
            .selectExpr(
                "tree_id",
                "origin AS message_id",
                "ancestor",
                "low_total + total AS total",
                "low_scored + scored AS scored",
            )
        )
        jump_tables.append(LookupTable(doubled, _MESSAGE_KEY))
        previous_count = row_count
        row_count = jump_tables[-1].table.count()
    return {
        1 << level: jump_tables[level] for level in reversed(range(len(jump_tables)))
    }


def _score_branches(
    messages: DataFrame, jump_tables: dict[int, LookupTable]
) -> DataFrame:
    """Return the `tree_id`, `leaf_id`, `length` and mean `score` of every root-to-leaf path."""
    (_, cyclic_jumps), *shorter_jumps = jump_tables.items()
    excluded = messages.selectExpr("tree_id", "parent_id AS message_id").union(
        cyclic_jumps.table.select(*_MESSAGE_KEY)
    )
    paths = join_null_safe(
        messages.select(*_MESSAGE_KEY), excluded.distinct(), _MESSAGE_KEY, "anti"
    ).selectExpr(
        *_MESSAGE_KEY,
        "message_id AS leaf_id",
        "0L AS length",
        "0D AS path_total",
        "0L AS path_scored",
    )
    for length, jump_table in shorter_jumps:
        extended_paths = jump_table.join(paths, "left").selectExpr(
            "tree_id",
            "if(scored IS NULL, message_id, ancestor) AS message_id",
            "leaf_id",
            f"length + if(scored IS NULL, 0, {length}) AS length",
            "path_total + coalesce(total, 0) AS path_total",
            "path_scored + coalesce(scored, 0) AS path_scored",
        )
        paths = checkpoint(extended_paths)
    mean_score = "round(nanvl(try_divide(path_total, path_scored), NULL), 9) AS score"
    return paths.selectExpr("tree_id", "leaf_id", "length", mean_score)


def _expand_branches(
    branches: DataFrame, jump_tables: dict[int, LookupTable]
) -> DataFrame:
    """Expand each branch into one row per `message_id`, with the message's `height` above the leaf."""
    paths = branches.selectExpr(
        *_BRANCH_COLUMNS, "length", "leaf_id AS message_id", "0L AS height"
    )
    for length, jump_table in list(jump_tables.items())[1:]:
        stack_expr = f"stack(2, message_id, height, ancestor, height + {length}) AS (message_id, height)"
        joined = join_null_safe(
            paths,
            jump_table.table.select(*_MESSAGE_KEY, "ancestor"),
            _MESSAGE_KEY,
            "left",
        )
        paths = joined.selectExpr(*_BRANCH_COLUMNS, "length", stack_expr).where(
            "height < length"
        )
    return paths
