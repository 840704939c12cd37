"""Round-trip tests for chat window formatting. All conversations are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from cubeyard.llm import chat
from cubeyard.sources.schemas import create_literal_df
from tests.llm.corpus import make_corpus_df, add_conflicting_columns
from tests.support import get_physical_plan


def collect_windows(spark, rows, **kwargs):
    turns = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    turns = add_conflicting_columns(turns.repartition(3), "position", "tokens", "block")
    windows = chat.format_windows(turns, **kwargs).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "targets": chat.extract_targets(F.col("text"), F.col("loss_spans")),
        }
    )
    assert "Python" not in get_physical_plan(windows)
    return windows.orderBy("conv_id", "first_turn").collect()


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    fragments = ["<", "[", "\\", "|", "s>", "/INST]", "end|>", "$1"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)] + [
        "a < b[0] \\n"
    ]
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, unescaped in (
        make_corpus_df(spark, texts)
        .select("text", escaped_col, chat.unescape(escaped_col))
        .collect()
    ):
        assert unescaped == text
        assert not any(token in escaped for token in ("<|", "<s>", "[/INST]"))
        assert escaped == text or not text.startswith("a")


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    messages = [
        ("system", "S"),
        *((role, f"{role[0]}{n}") for n in range(3) for role in ("user", "assistant")),
    ]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(messages)]
    windows = collect_windows(spark, rows, budget=40, history_turns=1, tokens=F.lit(6))
    assert [[turn.text for turn in window.turns] for window in windows] == [
        ["S", "u0", "a0", "u1"],
        ["S", "u1", "a1", "u2"],
        ["S", "u2", "a2"],
    ]
    assert windows[0].text.startswith(
        "<|start|>system<|text|>S<|end|><|start|>user<|text|>u0<|end|>"
    )
    windows = collect_windows(spark, rows, budget=50, history_turns=2, tokens=F.lit(6))
    assert [turn.text for turn in windows[1].turns] == ["S", "u1", "a1", "u2", "a2"]
    assert [(w.n_repeated, w.targets) for w in windows] == [
        (0, ["a0", "a1"]),
        (3, ["a2"]),
    ]


def test_long_conversation_round_trips_within_token_budget(spark):
    rng = random.Random(0)
    fragments = ["word ", "😀", "<|end|>", "</s>[INST]", "<\\|", "\n"]
    messages = [("system", "Be brief.")] + [
        (
            rng.choice(["user", "assistant", "<|text|>"]),
            "".join(rng.choices(fragments, k=rng.randrange(9))),
        )
        for _ in range(3 * chat.TURNS_PER_SECTION)
    ]
    messages[300] = ("assistant", "long " * 40_000)
    windows = collect_windows(
        spark, [(1, 5 * n, *turn) for n, turn in enumerate(messages)], budget=300
    )
    assert [
        tuple(turn) for w in windows for turn in w.turns[w.n_repeated :]
    ] == messages
    assert [text for w in windows for text in w.targets] == [
        t for r, t in messages if r == "assistant"
    ]
    assert all(tuple(window.turns[0]) == messages[0] for window in windows)
    assert [(w.first_turn, len(w.turns)) for w in windows if w.over_budget] == [
        (301, 2)
    ]
    assert [w.is_last for w in windows] == [False] * (len(windows) - 1) + [True]
    assert all(w.n_tokens <= 300 for w in windows if not w.over_budget)


def reference_windows(
    token_counts: list[int], has_system: bool, budget: int
) -> list[tuple[int, list[int]]]:
    """Return (first new position, all positions) per window, with up to two turns of history."""
    tokens_by_pos = dict(enumerate(token_counts, 1))
    windows = []
    for pos in tokens_by_pos:
        if (
            windows
            and sum(map(tokens_by_pos.get, windows[-1][1])) + tokens_by_pos[pos]
            <= budget
        ):
            windows[-1][1].append(pos)
            continue
        system = [1] if has_system and pos > 1 else []
        history = [
            prev_pos for prev_pos in (pos - 2, pos - 1) if prev_pos > len(system)
        ]
        history_budget = min(25, budget - sum(map(tokens_by_pos.get, [*system, pos])))
        while history and sum(map(tokens_by_pos.get, history)) > history_budget:
            history.pop(0)
        windows.append((pos, [*system, *history, pos]))
    return windows


@pytest.mark.parametrize("budget", [60, 2048])
def test_windows_match_single_pass_reference_at_any_length(spark, budget):
    rng = random.Random(budget)
    rows = []
    expected = []
    cases = product((255, 256, 257, 1000), (False, True), ([0], [1], [0, 2, 9, 30, 70]))
    for conv_id, (size, has_system, word_count_choices) in enumerate(cases):
        word_counts = rng.choices(word_count_choices, k=size)
        # Use each turn's position as its role to identify which turns a window contains.
        roles = ["system" if has_system else "1", *map(str, range(2, size + 1))]
        rows += [(conv_id, i, roles[i], "a " * word_counts[i]) for i in range(size)]
        reference = reference_windows(
            [n + chat.TOKENS_PER_TURN for n in word_counts], has_system, budget
        )
        expected += [
            (conv_id, first, [roles[pos - 1] for pos in positions])
            for first, positions in reference
        ]
    windows = collect_windows(spark, rows, budget=budget, history_tokens=25)
    assert [
        (w.conv_id, w.first_turn, [t.role for t in w.turns]) for w in windows
    ] == expected


@pytest.mark.parametrize("size", [6, 300])
def test_tied_turns_are_ordered_by_full_text(spark, size):
    texts = [f"{'x' * 100}{n:03}" for n in range(size)]
    (window,) = collect_windows(
        spark, [(1, 0, "user", text) for text in texts[::-1]], budget=20_000
    )
    assert [turn.text for turn in window.turns] == texts


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
        (1, 2, None, "who"),
        (None, 0, "assistant", "orphan"),
        (2, 0, "system", "alone"),
    ]
    null_id, edge_cases, system_only = collect_windows(spark, rows)
    assert (null_id.conv_id, null_id.targets, len(system_only.turns)) == (
        None,
        ["orphan"],
        1,
    )
    assert [turn.text for turn in edge_cases.turns] == ["a", "b", "", "", "who", "last"]
    assert (edge_cases.turns[4].role, edge_cases.targets) == ("", ["", ""])
    assert null_id.is_last and edge_cases.is_last and system_only.is_last
    assert collect_windows(spark, []) == []
