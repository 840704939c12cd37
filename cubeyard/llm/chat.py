"""Format conversations as training windows within a token budget, in built-in functions only.

A turn is written ``<|start|>role<|text|>text<|end|>``. Prefix sums of the turns' tokens choose
spans of whole turns. Every window keeps the conversation's system turn and repeats a little
history. An assistant text is under the loss mask only in the window where it is new.

Where a window begins depends on all turns before it. For a long conversation, each stretch of turns
works out, from token counts alone, where the windows lead from any of its turns. Pointer doubling
follows these hops from the first turn, and that cuts the conversation into sections of whole
windows, which are formatted apart.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.llm.frames import temp_column_name, materialize, text_or_empty
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.ordering import with_position

START = "<|start|>"
TEXT = "<|text|>"
END = "<|end|>"
# The three markers and the role.
TOKENS_PER_TURN = 4
# What follows '<' or '[' in a control string: ours, and those of other common templates.
CONTROL_SUFFIX_PATTERN = r"\||/?s>|/?INST\]|/?SYS>>"
# A conversation is formatted in sections of about this many turns, so no task holds a long one.
TURNS_PER_SECTION = 256
# So much of a tied turn's text decides its task. The rest orders it there.
SAMPLED_CHARS = 64

_IS_LEADING_SYSTEM_TURN = "position = 1 AND role = 'system'"


class _WindowLimits(NamedTuple):
    budget: int
    history_turns: int
    history_tokens: int

    def history(self, fresh: str) -> str:
        """SQL for the first turn that a window repeats, from the prefix ``sums`` and ``room``."""
        return f"""array_min(filter(sequence(greatest({fresh} - {self.history_turns}, 0), {fresh}),
            h -> h = {fresh} OR sums[{fresh}] - sums[h] <= {self.history_tokens}
                                AND sums[{fresh} + 1] - sums[h] <= room))"""


def escape(text: Column) -> Column:
    """Break each control string with a backslash, and lengthen such backslashes by one."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def estimate_token_count(text: Column) -> Column:
    """A token for every four letters or digits of a word, and for every other visible character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    tokens: Column | None = None,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    A window has the formatted ``text``, its ``n_tokens`` and the ``loss_spans`` (start from 0 and
    length, in code points). Its first ``n_repeated`` turns were in an earlier window, and
    ``first_turn`` is the place of the next one in the conversation, from 1. The window that ends
    a conversation ``is_last``. Turns are never cut: one that doesn't fit beside the system turn
    gets a window that is marked ``over_budget``. ``tokens`` gives exact token counts of the texts,
    in place of ``estimated_tokens``.

    The system turn is a first turn with the role 'system'. Null roles and texts are empty, null
    turn numbers come last, and null ids form one conversation. Rows with one turn number all
    stay, repeated ones too, ordered by role and whole text. Other columns are ignored, and no rows
    give none. The windows are those of one pass from the first turn on, at any length.
    """
    if budget < 1 or not 0 <= history_turns < TURNS_PER_SECTION:
        raise ValueError(
            f"The budget must be positive, and the history under {TURNS_PER_SECTION} turns."
        )
    limits = _WindowLimits(budget, history_turns, history_tokens)
    short, long, longest = _split_by_length(turns, tokens)
    sections = _collect_sections(
        _number_short_conversations(short).withColumn("entry", F.lit(1).cast("long"))
    )
    if longest:
        order = [
            F.asc_nulls_last("turn"),
            "role",
            F.substring("text", 1, SAMPLED_CHARS),
        ]
        numbered = with_position(long, ["conversation"], order, ties=["text", "tokens"])
        path = _find_reachable_hops(
            _compute_section_hops(numbered, limits), longest // TURNS_PER_SECTION + 1
        )
        sections = sections.unionByName(
            _collect_sections(_assign_turns_to_sections(numbered, path, history_turns))
        )
    return _render_windows(_build_windows(sections, limits), budget)


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def read(turn: Column) -> Column:
        role, said = (F.split_part(turn, F.lit(TEXT), F.lit(part)) for part in (1, 2))
        role = F.substr(role, F.lit(len(START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(F.array_remove(F.split(text, rf"\Q{END}\E"), ""), read)


def extract_targets(text: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def summarize_parsed_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its ``windows`` hold when parsed, to verify them against the source.

    ``turns_sha256`` digests each of the ``n_turns`` as a line of role and a line of text.
    ``loss_sha256`` digests the ``loss_chars`` under the mask. ``formatted_chars`` and ``n_windows``
    measure the output. A SHA-256 can't be computed in parts, so this check, unlike the formatting,
    holds one conversation's text in a row. Only those with several windows are shuffled for it.
    """

    def as_lines(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    fresh = F.filter(
        parse_turns(F.col("text")), lambda _, at: at >= F.col("n_repeated")
    )
    parsed = windows.withColumn("fresh", fresh).select(
        "conv_id",
        "first_turn",
        F.expr("first_turn = 1 AND is_last").alias("is_whole"),
        F.size("fresh").alias("n_turns"),
        F.array_join(F.transform("fresh", as_lines), "").alias("said"),
        F.array_join(extract_targets(F.col("text"), F.col("loss_spans")), "").alias(
            "learned"
        ),
        F.length("text").alias("formatted_chars"),
    )
    window = F.struct("first_turn", "said", "learned")
    whole = parsed.filter("is_whole").select(
        "conv_id", "n_turns", F.array(window).alias("windows"), "formatted_chars"
    )
    parted = parsed.filter("NOT is_whole")
    gathered = parted.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list(window)).alias("windows"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return gathered.unionByName(whole).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(windows.said, ''), 256) AS turns_sha256",
        "bigint(length(array_join(windows.learned, ''))) AS loss_chars",
        "sha2(array_join(windows.learned, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(windows)) AS n_windows",
    )


def _prefix_sums_sql(numbers: str) -> str:
    return f"aggregate({numbers}, array(0L), (s, n) -> array_append(s, element_at(s, -1) + n))"


def _split_by_length(
    turns: DataFrame, tokens: Column | None
) -> tuple[DataFrame, DataFrame, int | None]:
    """The turns of conversations that fit one section, those of the rest, and its largest size."""
    key = temp_column_name("conversation")
    keyed = turns.withColumn(key, F.struct("conv_id"))
    sizes = keyed.groupBy(key).count().filter(F.col("count") > TURNS_PER_SECTION)
    sizes = materialize(sizes, "long-conversations")
    counted = (
        estimate_token_count(escape(text_or_empty())) if tokens is None else tokens
    )
    short, long = (
        lookup_join(keyed, sizes.select(key), [key], how).select(
            F.col(key).alias("conversation"),
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            text_or_empty().alias("text"),
            (F.greatest(counted.cast("long"), F.lit(0)) + TOKENS_PER_TURN).alias(
                "tokens"
            ),
        )
        for how in ("anti", "semi")
    )
    return short, long, sizes.agg(F.max("count")).first()[0]


def _number_short_conversations(short: DataFrame) -> DataFrame:
    """Number the turns where they will be gathered, so that their texts are shuffled once."""
    whole = Window.partitionBy("conversation")
    ordered = whole.orderBy(F.asc_nulls_last("turn"), "role", "text", "tokens")
    position = F.row_number().over(ordered).cast("long")
    size = F.count("*").over(whole)
    return short.withColumns({"position": position, "group_size": size})


def _explode_turn_ranges_sql(first: str, last: str) -> str:
    """SQL for a row per ``stretch`` of ``SECTION_TURNS`` that has one of these positions."""
    ends = (
        f"(greatest({position}, 1) - 1) div {TURNS_PER_SECTION}"
        for position in (first, last)
    )
    return f"explode(sequence({', '.join(ends)})) AS stretch"


def _compute_section_hops(numbered: DataFrame, limits: _WindowLimits) -> DataFrame:
    """If a window begins at ``entry``, the first one beyond that stretch begins at ``exit``."""
    reach = limits.budget // TOKENS_PER_TURN + 1
    needed_until = f"if({_IS_LEADING_SYSTEM_TURN}, group_size, least(position + {limits.history_turns}, group_size))"
    dealt = numbered.selectExpr(
        "conversation",
        f"if({_IS_LEADING_SYSTEM_TURN}, tokens, 0) AS reserved",
        f"struct(position, if({_IS_LEADING_SYSTEM_TURN}, 0, tokens) AS tokens) AS turn",
        _explode_turn_ranges_sql(f"position - {reach}", needed_until),
    )
    is_near = f"turn.position > stretch * {TURNS_PER_SECTION} - {limits.history_turns}"
    stretches = dealt.groupBy("conversation", "stretch").agg(
        F.expr(f"{limits.budget} - max(reserved) AS room"),
        F.expr(f"sort_array(collect_list(turn) FILTER (WHERE {is_near})) AS turns"),
    )
    summed = stretches.selectExpr(
        "conversation",
        "room",
        f"{_prefix_sums_sql('turns.tokens')} AS sums",
        "turns[0].position AS origin",
        f"int(stretch * {TURNS_PER_SECTION} + 1 - turns[0].position) AS borrowed",
    )
    # A binary search on the prefix sums finds where the next window begins.
    steps = ", ".join(str(1 << bit) for bit in reversed(range(reach.bit_length())))
    beyond = f"""aggregate(array({steps}), i + 1,
        (j, step) -> if(get(sums, j + step) <= most, j + step, j))"""
    backward = (
        f"sequence(least(borrowed + {TURNS_PER_SECTION}, size(sums) - 1) - 1, borrowed)"
    )
    following = f"""transform({backward}, i -> transform(
        array(sums[{limits.history("i")}] + room), most -> struct(i AS at, {beyond} AS next))[0])"""
    exits = f"""aggregate({following}, cast(array() AS array<int>), (later, own) ->
        array_prepend(later, coalesce(get(later, own.next - own.at - 1), own.next)))"""
    return summed.selectExpr("*", f"posexplode_outer({exits})").selectExpr(
        "conversation", "origin + borrowed + pos AS entry", "origin + col AS exit"
    )


def _find_reachable_hops(hops: DataFrame, max_hops: int) -> DataFrame:
    """The hops that lead on from each conversation's first turn. Each pass doubles their number."""
    key = ["conversation", "target"]
    paths = materialize(
        hops.selectExpr("*", "exit AS target", "entry = 1 AS reached"), "window-hops"
    )
    for _ in range((max_hops - 1).bit_length()):
        further = paths.selectExpr(
            "conversation", "entry AS target", "target AS further"
        )
        arrivals = paths.filter("reached").selectExpr(
            "conversation", "target AS entry", "true AS arrived"
        )
        joined = paths.join(further.hint("merge"), key, "left").join(
            arrivals.hint("merge"), ["conversation", "entry"], "left"
        )
        # Paths that have ended get targets of their own, so that they don't meet in one task.
        doubled = "coalesce(if(further > 0, further, NULL), -entry) AS target"
        paths = joined.selectExpr(
            *hops.columns, doubled, "reached OR arrived <=> true AS reached"
        )
        paths = materialize(paths, "window-hops")
    return paths.filter("reached").select(*hops.columns)


def _assign_turns_to_sections(
    numbered: DataFrame, path: DataFrame, history_turns: int
) -> DataFrame:
    """Each turn with the ``entry`` of every section that needs it."""
    first = f"entry - {history_turns}"
    sections = path.selectExpr("*", _explode_turn_ranges_sql(first, "exit - 1"))
    turns = numbered.selectExpr(
        "*",
        _explode_turn_ranges_sql(
            "position", f"if({_IS_LEADING_SYSTEM_TURN}, group_size, position)"
        ),
    )
    return turns.join(sections.hint("merge"), ["conversation", "stretch"]).filter(
        f"""if({_IS_LEADING_SYSTEM_TURN}, stretch = (entry - 1) div {TURNS_PER_SECTION},
               position BETWEEN {first} AND exit - 1)"""
    )


def _collect_sections(numbered: DataFrame) -> DataFrame:
    """Each section's ``turns``, led by the history before its entry, and the ``system`` turn."""
    listed = "collect_list(struct(position, role, text, tokens))"
    return numbered.groupBy("conversation", "entry").agg(
        F.max("group_size").alias("group_size"),
        F.expr(f"{listed} FILTER (WHERE {_IS_LEADING_SYSTEM_TURN}) AS system"),
        F.expr(
            f"sort_array({listed} FILTER (WHERE NOT ({_IS_LEADING_SYSTEM_TURN}) OR entry = 1)) AS turns"
        ),
    )


def _build_windows(sections: DataFrame, limits: _WindowLimits) -> DataFrame:
    """Extend a window while its turns fit, and start the next with the history that fits."""
    costs = (
        "transform(turns, t -> if(t.position = 1 AND size(system) > 0, 0L, t.tokens))"
    )
    summed = sections.selectExpr(
        "*",
        f"{_prefix_sums_sql(costs)} AS sums",
        f"{limits.budget} - coalesce(get(system, 0).tokens, 0) AS room",
        "int(entry - turns[0].position) AS borrowed",
    )
    cuts = f"""aggregate(sequence(borrowed, size(turns) - 1),
        cast(array() AS array<struct<history: int, fresh: int>>),
        (cuts, i) -> if(sums[i + 1] - sums[try_element_at(cuts, -1).history] <= room, cuts,
            array_append(cuts, struct({limits.history("i")} AS history, i AS fresh))))"""
    spans = summed.withColumn("cuts", F.expr(cuts)).selectExpr(
        "conversation.conv_id",
        "group_size",
        "system",
        """inline(transform(cuts, (cut, w) -> struct(
               turns[cut.fresh].position AS first_turn,
               slice(turns, cut.history + 1,
                     coalesce(get(cuts, w + 1).fresh, size(turns)) - cut.history) AS span)))""",
    )
    return spans.selectExpr(
        "conv_id",
        "first_turn",
        "try_element_at(span, -1).position = group_size AS is_last",
        "if(span[0].position = 1, span, concat(system, span)) AS turns",
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    def written(turn: Column) -> Column:
        is_fresh = turn["position"] >= F.col("first_turn")
        return F.struct(
            F.concat(F.lit(START), escape(turn["role"]), F.lit(TEXT)).alias("head"),
            escape(turn["text"]).alias("body"),
            (is_fresh & (turn["role"] == "assistant")).alias("learn"),
        )

    lengths = f"transform(parts, p -> length(p.head) + length(p.body) + {len(END)})"
    added = {
        "parts": F.transform("turns", written),
        "n_tokens": F.expr("aggregate(turns, 0L, (n, t) -> n + t.tokens)"),
    }
    return windows.withColumns(added).selectExpr(
        "conv_id",
        "first_turn",
        "is_last",
        "size(filter(turns, t -> t.position < first_turn)) AS n_repeated",
        f"array_join(transform(parts, p -> concat(p.head, p.body, '{END}')), '') AS text",
        f"""array_compact(zip_with(parts, {_prefix_sums_sql(lengths)}, (p, at) -> if(p.learn,
                struct(int(at + length(p.head)) AS start, length(p.body) AS length), NULL)))
            AS loss_spans""",
        "n_tokens",
        f"n_tokens > {budget} AS over_budget",
    )
