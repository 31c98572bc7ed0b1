"""Convert threads with quoted replies, such as email and forum threads, into chat conversations.

Only built-in Spark functions are used. No step collects an entire thread, so threads can be arbitrarily large.

A message is identified by `thread` and `key`. The key sorts by turn (nulls last), then by a hash of role and text.
Duplicate rows therefore count as one message, and distinct messages with the same turn have a deterministic order.
Rows with a null thread id are grouped into a single thread.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caseweave.llm.frames import column, stored
from caseweave.operators.ordering import Ordering, last_known, previous
from caseweave.sources.storage import materialize

MAX_MESSAGES = 256

QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[ \t]*+>"
# Matches a line such as "On Monday, Kim wrote:" that introduces a more deeply nested quote.
ATTRIBUTION_PATTERN = r"(?md)^(>*+).*+(?<=wrote:|writes:|schrieb:|écrit :|escribió:)\n(?=(?:>*+[ \t]*+\n)?\1>)"
PARAGRAPH_PATTERN = r"(?md)^(>*+)[ \t]*+\S.*+(?:\n\1(?!>)[ \t]*+\S.*+)*+"
QUOTED_LINE_PATTERN = r"(?md)^>.*+\n?"
SENTENCE_END_PATTERN = r"[.!?]\s"


def parse_messages(
    messages: DataFrame,
    thread: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Materialize each row's `thread`, `key`, `role`, unquoted `content` and `passages`.

    Quoted text is not read downstream. Each passage has a quote `level` (0 for unquoted text) and the `hash` and
    `length` of its lowercased letters and digits. Null text is treated as empty and has no passages.
    """
    full_text = coalesce(column(text), lit(""))
    message_hash = xxhash64(column(role).isNull(), column(role), full_text)
    normalized_text = regexp_replace(
        regexp_replace(full_text, r"\r\n?", "\n"), QUOTE_MARKER_PATTERN, ">"
    )
    parsed = messages.select(
        struct(column(thread).alias("id")).alias("thread"),
        struct(
            column(turn).isNull().alias("no_turn"),
            column(turn).alias("turn"),
            message_hash.alias("hash"),
        ).alias("key"),
        column(role).alias("role"),
        regexp_replace(normalized_text, ATTRIBUTION_PATTERN, "").alias("text"),
    )
    return stored(
        parsed.withColumns(
            {
                "content": _strip_quoted_lines(parsed.text),
                "passages": _hash_passages(parsed.text),
            }
        ).drop("text")
    )


def link_replies(parsed_messages: DataFrame) -> DataFrame:
    """Return `thread`, `key`, the `parent` key and the link's `quote_level` for each message from `parse_messages`.

    A quoted passage is matched to the latest earlier message in the thread that contains it unquoted. The parent is
    the message quoted at the lowest level, with ties broken by most quoted text, then by recency. A message with no
    matched quote falls back to the previous message and has a null quote level. A thread's first message has no parent.
    """
    passages = parsed_messages.select("thread", "key", inline("passages")).withColumn(
        "is_own", col("level") == 0
    )
    # As-of join on the hash. A message's quotes sort before its unquoted passages, which prevents self-matches.
    source_key = last_known(when(col("is_own"), col("key")))
    matched = Ordering(passages, ["thread", "hash"], ["key", "is_own"]).scan(
        passages, source=source_key
    )
    candidates = matched.where("NOT is_own AND source IS NOT NULL").groupBy(
        "thread", "key", "source", "level"
    )
    best_candidate = F.max(
        struct((-col("level")).alias("nearness"), "length", "source")
    )
    quoted_parents = (
        candidates.agg(F.sum("length").alias("length"))
        .groupBy("thread", "key")
        .agg(best_candidate.alias("best"))
    )

    keys = materialize(parsed_messages.select("thread", "key").distinct())
    with_previous = Ordering(keys, ["thread"], ["key"]).scan(
        keys, before=previous(col("key"))
    )
    return with_previous.join(quoted_parents, ["thread", "key"], "left").selectExpr(
        "thread",
        "key",
        "coalesce(best.source, before) AS parent",
        "-best.nearness AS quote_level",
    )


def build_conversations(
    messages: DataFrame,
    thread: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    max_messages: int = MAX_MESSAGES,
) -> DataFrame:
    """Deduplicate messages, strip quotes and group them into conversations where each replies to the previous one.

    The first reply to a message continues its conversation. Each later reply starts a new one, with `replies_to` set
    to that message's turn. A conversation is identified by its thread and `first_turn`, and is split into rows of at
    most `max_messages` messages, numbered by a 0-based `part`. `messages` holds (turn, role, content, quote_level).

    Null or fully quoted text yields empty content. Null roles and turns are preserved. Other columns are ignored.
    """
    if max_messages < 1:
        raise ValueError("A part holds at least one message")
    parsed = parse_messages(messages, thread, turn, role, text)
    links = materialize(link_replies(parsed))
    positions = _assign_chain_positions(links).join(
        links.drop("parent"), ["thread", "key"]
    )
    message = struct("key.turn", "role", "content", "quote_level").alias("message")
    return (
        parsed.drop("passages")
        .dropDuplicates(["thread", "key"])
        .join(positions, ["thread", "key"])
        .groupBy("thread", "chain", expr(f"position DIV {max_messages}").alias("part"))
        .agg(
            sort_array(collect_list(struct("position", message)))["message"].alias(
                "messages"
            )
        )
        .selectExpr(
            "thread.id",
            "chain.key.turn AS first_turn",
            "part",
            "chain.parent.turn AS replies_to",
            "messages",
        )
        .withColumnRenamed("id", thread)
    )


def render_conversations(
    conversations: DataFrame, default_role: str = "user"
) -> DataFrame:
    """Replace `messages` with `n_messages`, `n_linked` (messages linked by a quote) and the ChatML `text`.

    ChatML special tokens inside a message are escaped by inserting a space.
    """

    def render_message(message: Column) -> Column:
        body = concat_ws(
            "\n", coalesce(message["role"], lit(default_role)), message["content"]
        )
        return concat(
            lit("<|im_start|>"),
            replace(body, lit("<|im_"), lit("< |im_")),
            lit("<|im_end|>"),
        )

    linked_messages = F.filter(
        "messages", lambda message: message["quote_level"].isNotNull()
    )
    output_columns = {
        "n_messages": size("messages").cast("long"),
        "n_linked": size(linked_messages).cast("long"),
        "text": array_join(transform("messages", render_message), "\n"),
    }
    return conversations.withColumns(output_columns).drop("messages")


def _strip_quoted_lines(text: Column) -> Column:
    return btrim(
        regexp_replace(
            regexp_replace(text, QUOTED_LINE_PATTERN, ""), r"\n{3,}+", "\n\n"
        ),
        lit(" \t\n"),
    )


def _hash_passages(text: Column) -> Column:
    """Hash a text's paragraphs, their sentences, and the lines of each sentence.

    Paragraph hashes match full quotes, sentence hashes match rewrapped quotes, and line hashes match trimmed quotes.
    """
    space, line_end, sentence_end = map(lit, " \n\r")

    def normalize_paragraph(paragraph: Column) -> Column:
        delimited = lower(
            regexp_replace(paragraph, lit(SENTENCE_END_PATTERN), sentence_end)
        )
        # Removing spaces with a literal replace is much faster than leaving them to the regex.
        normalized = regexp_replace(
            replace(delimited, space), r"[^\p{L}\p{N}\n\r]++", ""
        )
        return struct(
            length(regexp_extract(paragraph, "^>*+", 0)).alias("level"),
            normalized.alias("normal"),
        )

    def hash_paragraph(paragraph: Column) -> Column:
        level = paragraph["level"].alias("level")
        normalized = paragraph["normal"]
        unwrapped = replace(normalized, line_end)
        variants = [
            replace(unwrapped, sentence_end),
            unwrapped,
            replace(normalized, line_end, sentence_end),
        ]
        passages = array_remove(
            array_distinct(split(concat_ws("\r", *variants), sentence_end)), ""
        )
        return transform(
            passages,
            lambda passage: struct(
                level, xxhash64(passage).alias("hash"), length(passage).alias("length")
            ),
        )

    paragraphs = regexp_extract_all(text, lit(PARAGRAPH_PATTERN), 0)
    return flatten(
        transform(transform(paragraphs, normalize_paragraph), hash_paragraph)
    )


def _assign_chain_positions(links: DataFrame) -> DataFrame:
    """Assign each message its `position` in a chain of first replies, and the `chain`'s first key and parent.

    Uses pointer jumping: each iteration doubles the distance of a message's `up` pointer until it reaches a resolved
    message. No two messages point to the same ancestor, so the joins have no hot keys. Fully resolved chains are
    dropped from later iterations.
    """
    replies_by_parent = links.where("parent IS NOT NULL").groupBy(
        "thread", col("parent").alias("up")
    )
    state = links.join(
        replies_by_parent.agg(F.min("key").alias("key")), ["thread", "key"], "left"
    ).selectExpr(
        "thread",
        "key",
        "up",
        "struct(key, parent) AS chain",
        "IF(up IS NULL, 0L, 1L) AS position",
        "true AS is_new",
    )
    pointer_jump_expr = """inline(array(
        struct(key, above.up, above.chain, position + above.position AS position, true AS is_new),
        struct(up AS key, above.up, above.chain, above.position, false AS is_new)
    ))"""
    resolved = []
    while True:
        state = materialize(state)
        resolved.append(
            state.where("up IS NULL AND is_new").select(
                "thread", "key", "chain", "position"
            )
        )
        unresolved = state.where("up IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
        ancestors = state.selectExpr(
            "thread", "key AS up", "struct(up, chain, position) AS above"
        )
        state = (
            unresolved.join(ancestors, ["thread", "up"])
            .selectExpr("thread", pointer_jump_expr)
            .where("is_new OR up IS NULL")
        )
