"""Test deduplication of repeated substrings and long passages against a brute-force reference."""

import random
import re
from collections import Counter

from cubeyard.llm import repeats
from tests.llm.corpus import (
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    add_conflicting_columns,
)


def words(count: int, seed: int, letters: int = 4) -> str:
    """Generate a text of random fixed-length words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=letters)) for _ in range(count)
    )


def reference_runs(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    runs = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        runs.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return runs


def remove_byte_runs(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    removed_offsets = {offset for run in runs for offset in range(*run)}
    return bytes(
        byte for offset, byte in enumerate(text) if offset not in removed_offsets
    )


def remove_overlapping_characters(text: bytes, runs: list[tuple[int, int]]) -> str:
    removed_offsets = {offset for run in runs for offset in range(*run)}
    characters = re.finditer(rb"[^\x80-\xbf][\x80-\xbf]*", text)
    return b"".join(
        c[0] for c in characters if removed_offsets.isdisjoint(range(*c.span()))
    ).decode()


def test_removes_duplicate_passage_shorter_than_repeat_byte_threshold(spark):
    passage = words(51, 1)
    phrase = words(50, 2)
    unique_text = words(300, 3)
    texts = [
        f"1 {passage} 2",
        f"3 {passage} 4",
        f"5 {phrase} 6",
        f"7 {phrase} 8",
        unique_text,
    ]
    actual = collect_by_doc_id(
        repeats.remove_repeats_and_passages(make_corpus_df(spark, texts))
    )
    assert [actual[doc_id].text for doc_id in range(5)] == ["12", "34", *texts[2:]]
    assert [len(actual[doc_id].passages) for doc_id in range(5)] == [1, 1, 0, 0, 0]
    assert [actual[doc_id].kept.decode() for doc_id in range(5)] == texts


def test_repeat_and_passage_removal_match_brute_force_on_edge_cases(spark):
    passage_only = words(60, 1)
    repeat_only = words(20, 2, letters=30)
    repeat_and_passage = words(120, 3)
    rows = [
        (1, f"é{passage_only}é {words(80, 4)} {repeat_only}"),
        (1, f"©{passage_only}è {words(20_000, 5)} {repeat_and_passage}"),
        (
            None,
            f"{repeat_only} {words(30, 6)} {repeat_and_passage[:300]} {words(9, 7)} {repeat_and_passage}",
        ),
        (2, f"{words(55, 8)} - {words(55, 8)}"),
        *[(3, words(70, 9))] * 2,
        (4, None),
        (5, ""),
    ]
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    runs_per_length = (reference_runs(texts, length) for length in (400, 200))
    for (doc_id, _), text, spans, runs in zip(rows, texts, *runs_per_length):
        passages = [run for run in runs if len(text[slice(*run)].split()) > 50]
        cleaned_text = remove_overlapping_characters(text, spans + passages)
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                remove_byte_runs(text, spans),
                passages,
                cleaned_text,
            )
        )
    docs = add_conflicting_columns(
        make_docs_df(spark, rows), "spans", "passages", "is_long", "start"
    )
    result = repeats.remove_repeats_and_passages(docs).collect()
    actual = [
        (doc_id, size, [*map(tuple, spans)], bytes(kept), [*map(tuple, passages)], text)
        for doc_id, size, spans, kept, passages, text in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert repeats.remove_repeats_and_passages(make_docs_df(spark, [])).count() == 0
