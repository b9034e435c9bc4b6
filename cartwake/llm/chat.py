"""Format conversation turns as training text with a loss mask, and parse it back, using only Spark expressions.

A message is `<|im_start|>role\\n...<|im_end|>\\n`. Consecutive turns with the same role are merged into one message,
separated by `<|im_sep|>`. Roles and texts are escaped by inserting a backslash after every `<` that is followed by `|`
or a backslash. Escaped content never contains `<|`, so turns cannot inject special tokens and always round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.joins import broadcast_if_small, lookup_join
from cartwake.operators.ranking import with_running_total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Encodes a newline inside a role, which would otherwise terminate the header.
_ROLE_BREAK = "<|im_break|>"

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Restore text encoded by `escape`."""
    return _replace(text, "<\\", "<")


def _role_header(role: Column) -> Column:
    return _replace(escape(role), "\n", _ROLE_BREAK)


def _merge_turns(turns: Column) -> Column:
    """Group sorted turns into messages, merging consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        extended_message = last_message.withField(
            "texts", F.array_append(last_message["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_message
        )
        return F.when(last_message["role"] == turn["role"], merged).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_SCHEMA), append_turn)


def _render_messages(messages: Column) -> Column:
    def render(message: Column) -> Column:
        body = F.array_join(message["texts"], SEPARATOR)
        return F.concat(F.lit(START), message["role"], F.lit("\n"), body, F.lit(END))

    return F.array_join(F.transform(messages, render), "")


def _compute_loss_spans(messages: Column, trained_role: Column) -> Column:
    """Compute the character spans of the `trained_role` texts in the rendered messages from cumulative lengths."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_message(state: Column, message: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            end = acc["at"] + F.length(text)
            new_spans = F.array_append(
                acc["spans"], F.struct(acc["at"].alias("start"), end.alias("end"))
            )
            return make_state(
                end + len(SEPARATOR),
                F.when(message["role"] == trained_role, new_spans).otherwise(
                    acc["spans"]
                ),
            )

        def finish_message(acc: Column) -> Column:
            return make_state(acc["at"] - len(SEPARATOR) + len(END), acc["spans"])

        initial_state = make_state(
            state["at"] + len(START) + F.length(message["role"]) + 1, state["spans"]
        )
        return F.aggregate(message["texts"], initial_state, scan_text, finish_message)

    return F.aggregate(
        messages, make_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)), scan_message
    )["spans"]


def _split_by_turn_count(turns: DataFrame, part_size: int) -> DataFrame:
    """Reassign turns to parts of `part_size` turns each, counting from the start of each conversation.

    The sort cannot spread identical rows across partitions, so duplicate turns are collapsed to a count before it and
    expanded again within their parts.
    """
    sort_cols = ["conv_id", "part", "turn"]
    running_counts = with_running_total(
        turns.groupBy(*sort_cols).agg(F.count("*").alias("copies")),
        sort_cols,
        "copies",
        "so_far",
    )
    conv_offsets = running_counts.groupBy("conv_id").agg(
        F.expr("min(so_far - copies) AS start")
    )
    return (
        lookup_join(running_counts, conv_offsets, ["conv_id"], "inner")
        .selectExpr(
            "conv_id",
            "turn",
            "so_far - copies - start AS first",
            "so_far - start AS stop",
        )
        .withColumn(
            "part",
            F.expr(
                f"explode(sequence(first div {part_size:d}, (stop - 1) div {part_size:d}))"
            ),
        )
        .repartition("conv_id", "part")
        .withColumn(
            "copies",
            F.expr(
                f"int(least(stop, (part + 1) * {part_size:d}) - greatest(first, part * {part_size:d}))"
            ),
        )
        .selectExpr("conv_id", "part", "explode(array_repeat(turn, copies)) AS turn")
    )


def _split_oversized_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Re-split by turn count any conversation that has more than `part_size` turns in a single `part`."""
    turn_counts = turns.groupBy("conv_id", "part").count()
    oversized_ids = broadcast_if_small(
        turn_counts.filter(F.col("count") > part_size).select("conv_id").distinct()
    )
    if oversized_ids.isEmpty():
        return turns
    split_turns = _split_by_turn_count(
        lookup_join(turns, oversized_ids, ["conv_id"], "left_semi"), part_size
    )
    return lookup_join(turns, oversized_ids, ["conv_id"], "left_anti").unionByName(
        split_turns
    )


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Build one training text per conversation and `part` from rows of `conv_id`, `turn`, `role` and `text`.

    The output columns are `conv_id`, `part`, `text`, `n_messages` and `loss_spans`. Each span holds the `start` and
    exclusive `end`, in code points, of one `trained_role` text, excluding headers and special tokens. Each part covers
    `turns_per_part` turn numbers and is well formed on its own, so a very long conversation is spread over many tasks.
    If null, negative or duplicate turn numbers would overfill a part, the conversation is split by turn count instead.

    A null role or text is treated as empty. Ties on turn number are broken by role and text, and duplicate rows are
    kept. Turns with a null number sort last in part 0. Rows with a null `conv_id` form one conversation. Text is never
    truncated, other columns are ignored, and empty input produces no rows.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn"),
        _role_header(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    part = F.coalesce(F.expr(f"greatest(turn, 0) div {turns_per_part:d}"), F.lit(0))
    turns_with_part = _split_oversized_parts(
        turns.select("conv_id", part.alias("part"), turn.alias("turn")), turns_per_part
    )
    merged = _merge_turns(F.sort_array(F.collect_list("turn")))
    grouped = turns_with_part.groupBy("conv_id", "part").agg(merged.alias("messages"))
    messages = F.col("messages")
    return grouped.select(
        "conv_id",
        "part",
        _render_messages(messages).alias("text"),
        F.size(messages).alias("n_messages"),
        _compute_loss_spans(messages, _role_header(F.lit(trained_role))).alias(
            "loss_spans"
        ),
    )


def _split_on_literal(text: Column, delimiter: str, limit: int = -1) -> Column:
    return F.split(text, rf"\Q{delimiter}\E", limit)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped `role` and `text` structs, splitting merged turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = unescape(
            _replace(
                F.substr(header_and_body[0], F.lit(len(START) + 1)), _ROLE_BREAK, "\n"
            )
        )
        texts = _split_on_literal(header_and_body[1], SEPARATOR)
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(_split_on_literal(formatted, END), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: _split_on_literal(message, "\n", 2)),
            parse_message,
        )
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate the results without a separator."""
    span_texts = F.transform(
        spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(span_texts, "")


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and compute per-conversation counts and digests for auditing.

    `turns_sha256` hashes each turn's role and text, each followed by a newline; `loss_sha256` hashes the text in the
    loss spans. A digest is computed in one pass, so, unlike formatting, this collects all parts of a multi-part
    conversation into one row. Single-part conversations are not shuffled again.
    """
    parsed = chats.withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = parsed.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        extract_masked_text(F.col("text"), F.col("loss_spans")).alias("masked"),
    )

    def concat_parts(column: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("part", column)))[column], ""
        ).alias(column)

    multipart_ids = broadcast_if_small(
        chats.filter("part > 0").select("conv_id").distinct()
    )
    count_aggs = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multipart_groups = lookup_join(
        parts, multipart_ids, ["conv_id"], "left_semi"
    ).groupBy("conv_id")
    reassembled = multipart_groups.agg(
        *count_aggs, concat_parts("transcript"), concat_parts("masked")
    )
    conversations = (
        lookup_join(parts, multipart_ids, ["conv_id"], "left_anti")
        .drop("part")
        .unionByName(reassembled)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
