import hashlib
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import array_join, col

from tallyweave.llm.chat_template import ChatTemplate
from tallyweave.llm.queries import compute_conversation_digests
from tallyweave.llm.reply_trees import select_top_branches
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import load_table_rows, with_conflicting_columns

# All messages and turns are synthetic test data.
MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def get_branch_texts(spark, rows, per_tree):
    branches = select_top_branches(
        with_conflicting_columns(create_small_dataframe(spark, rows, MESSAGE_SCHEMA)),
        per_tree,
    )
    return branches.select("tree_id", "rank", array_join("turns.text", " "))


def test_top_branches_match_brute_force_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for tree_id, lookback in enumerate([1, 2, 4, 30]):
        parents = [
            None,
            *(rng.randrange(max(0, node - lookback), node) for node in range(1, 40)),
        ]
        scores = [float(rng.randint(0, 3)) for _ in parents]
        rows += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in range(40)
        ]
        paths = [[leaf] for leaf in range(40) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        sort_keys = [
            (
                -round(fmean(scores[node] for node in path), 9),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        ]
        expected += [
            (tree_id, rank, " ".join(map(str, key[-1])))
            for rank, key in enumerate(sorted(sort_keys)[:5], 1)
        ]
    assert_same_rows(get_branch_texts(spark, rows, 5), expected)


def test_ranks_deep_high_fanout_tree_without_materializing_all_branches(spark):
    depth, num_replies = (
        1000,
        100_000,
    )  # Materializing every branch would produce 10^8 messages.
    messages = spark.range(depth + num_replies).selectExpr(
        "0L AS tree_id",
        "id AS message_id",
        f"nullif(least(id, {depth}) - 1, -1) AS parent_id",
        "'user' AS role",
        "string(id) AS text",
        f"if(id = 54321, {depth + 1}D, 0D) AS score",
    )
    (top_branch,) = select_top_branches(messages).collect()
    assert (top_branch.score, [turn.text for turn in top_branch.turns]) == (
        1.0,
        [*map(str, range(depth)), "54321"],
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark, any_size):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "worse", -2.0),
        (1, 3, 1, "assistant", "better", -1.0),
        (1, None, 3, "user", "nameless", 9.0),
        *((2, node, (node + 1) % 3, "user", "cycle", 9.0) for node in range(3)),
        (2, 3, 0, "user", "below", 9.0),
        (2, 4, 4, "user", "loop", 9.0),
        (2, 5, None, None, "alone", 0.0),
        (None, 1, None, "user", "no", 1.0),
        (None, 2, 1, "assistant", "tree", 1.0),
    ]
    expected = [
        (1, 1, "orphan better"),
        (1, 2, "orphan unscored"),
        (2, 1, "alone"),
        (None, 1, "no tree"),
    ]
    assert_same_rows(get_branch_texts(spark, rows, 3), expected)


def test_chat_template_returns_formatted_text_and_loss_mask(spark):
    turns = [([("user", "a</s>"), ("assistant", "😀\\")],)]
    df = create_small_dataframe(
        spark, turns, "turns array<struct<role string, text string>>"
    )
    text, spans = df.select(ChatTemplate().format(col("turns"))).first()[0]
    assert text == r"<s>[INST]user[/INST]a<\/s></s>[INST]assistant[/INST]😀\\</s>"
    assert [text[start:end] for start, end in spans] == ["😀\\\\"]


def test_rejects_special_tokens_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="marks"):
        ChatTemplate(end_turn="<<end>>")


def test_conversations_round_trip_losslessly(spark):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        " ok",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "", "[/INST]\n"]
    rows = [
        (
            -conversation,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conversation in range(10, 110)
        for turn in range(0, rng.randint(1, 12), 2)
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, None, "assistant", None),
        (-1, 0, "user", "b"),
        (-1, 0, "user", "a"),
    ] * 2
    rows += [(-2, 0, "assistant", "long </s> " * 100_000)]
    rows += [tuple(row.values()) for row in load_table_rows("conversations")]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert_same_rows(
        compute_conversation_digests(
            with_conflicting_columns(create_small_dataframe(spark, rows, TURN_SCHEMA))
        ).drop("formatted_chars"),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            create_small_dataframe(spark, [], TURN_SCHEMA)
        ).count()
        == 0
    )
