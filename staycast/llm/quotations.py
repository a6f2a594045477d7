"""Reconstruct conversations from email and forum threads and strip the quoted text.

A quoted line starts with one `>` per level. To find each message's parent, quoted passages are hashed and joined to
the messages in which they first appeared. Uses only built-in DataFrame operations.
"""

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
    count,
    explode,
    expr,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from staycast.llm.expressions import bind, make_struct
from staycast.llm.tree_order import with_depth_first_order
from staycast.operators.dedup import deduplicate_by_key
from staycast.runtime import materialize

MESSAGES_PER_PART = 256

_QUOTE_PREFIX = r"^[ \t>]*>"
_ATTRIBUTION = r"(?i)\b(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"[.!?。！？]\s"
_WHITESPACE = " \t\r\n"


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (`conv_id`, `turn`, `role`, `text`) to its parent, strip quotes and add the thread order.

    The parent is the earlier message in the conversation that originated the most passages in the outermost quote
    level, with ties going to the latest. If that level has no matches, the next level is used. `reply_to` is the
    parent's turn and `quote_level` is the matched level; both are null if no quote matches. `position` is the
    zero-based depth-first order in the reply tree, and `depth` is the number of ancestors. Messages without a parent
    are ordered by turn.

    Duplicate rows are dropped. Ties on turn are broken by a hash of role and text, and null turns sort last. Rows with
    a null `conv_id` form one conversation. Null text is treated as empty, null roles are preserved, and other columns
    are ignored.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    role = col("role").cast("string")
    turn = col("turn").cast("bigint")
    parsed = messages.select(
        struct("conv_id").alias("group"),
        make_struct(
            undated=turn.isNull(), turn=turn, digest=xxhash64(role.isNull(), role, text)
        ).alias("node"),
        role,
        parse_quote_levels(text).alias("lines"),
    )
    keys = ["group", "node"]
    hashed = materialize(
        parsed.select(*keys, inline_outer(bind(col("lines"), _hash_passages_by_level)))
    )
    ordered = with_depth_first_order(
        hashed.select(*keys).distinct().join(_resolve_parents(hashed), keys, "left")
    )
    bodies = deduplicate_by_key(
        parsed.select(*keys, "role", bind(col("lines"), _strip_quotes).alias("text")),
        keys,
    )
    return bodies.join(ordered, keys).selectExpr(
        "group.conv_id",
        "position",
        "node.turn",
        "parent.turn AS reply_to",
        "quote_level",
        "depth",
        "role",
        "text",
    )


def build_conversations(
    messages: DataFrame, part_size: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate `link_replies` into `conv_id`, `part`, `n_messages`, `n_replies` and thread-ordered `messages`.

    Conversations longer than `part_size` messages are split across rows to bound the row size.
    """
    linked = link_replies(messages)
    return linked.groupBy("conv_id", expr(f"position DIV {part_size} AS part")).agg(
        count("*").alias("n_messages"),
        count("quote_level").alias("n_replies"),
        sort_array(collect_list(struct(*linked.drop("conv_id").columns))).alias(
            "messages"
        ),
    )


def parse_quote_levels(text: Column) -> Column:
    """Split text into lines, each with its quote `level` (0 if unquoted) and its `body` without the quote prefix."""

    def parse_line(line: Column) -> Column:
        return bind(
            regexp_extract(line, _QUOTE_PREFIX, 0),
            lambda prefix: make_struct(
                level=length(prefix) - length(replace(prefix, lit(">"))),
                body=substr(line, length(prefix) + 1),
            ),
        )

    return transform(split(replace(text, lit("\r\n"), lit("\n")), "\n"), parse_line)


def _resolve_parents(hashed: DataFrame) -> DataFrame:
    passages = hashed.select(
        "group", "node", "level", explode("passages").alias("passage")
    )
    # One row per passage on this side prevents join fan-out and lets Spark split skewed, frequently quoted keys.
    originals = materialize(
        passages.filter("level = 0")
        .groupBy("group", "passage")
        .agg(F.min("node").alias("parent"))
    )
    matches = (
        passages.filter("level > 0")
        .join(originals, ["group", "passage"])
        .filter("parent < node")
    )
    votes = matches.groupBy("group", "node", "level", "parent").count()
    best = F.max(
        make_struct(outer=-col("level"), votes=col("count"), parent=col("parent"))
    )
    return votes.groupBy("group", "node").agg(
        best["parent"].alias("parent"), (-best["outer"]).alias("quote_level")
    )


def _hash_passages_by_level(lines: Column) -> Column:
    """Hash the lines at each quote level, and the sentences too because quoting may rewrap lines.

    Hashes ignore case and all characters other than letters and digits.
    """

    def hash_passages(bodies: Column) -> Column:
        passages = concat(bodies, split(array_join(bodies, " "), _SENTENCE_END))
        normalised = transform(
            passages, lambda passage: regexp_replace(passage, r"[^\p{L}\p{N}]+", "")
        )
        return array_distinct(
            transform(array_remove(normalised, ""), lambda passage: xxhash64(passage))
        )

    def hash_level(level: Column) -> Column:
        bodies = transform(
            F.filter(lines, lambda line: line["level"] == level),
            lambda line: lower(line["body"]),
        )
        return make_struct(level=level, passages=bind(bodies, hash_passages))

    return transform(array_distinct(lines["level"]), hash_level)


def _strip_quotes(lines: Column) -> Column:
    """Return the message text without quoted lines or their attribution lines, such as "Ada wrote:"."""

    def is_original(line: Column, index: Column) -> Column:
        next_line = get(lines, index + 1)
        is_blank = (next_line["level"] == 0) & (
            btrim(next_line["body"], lit(_WHITESPACE)) == ""
        )
        next_level = coalesce(
            when(is_blank, get(lines, index + 2)).otherwise(next_line)["level"], lit(0)
        )
        return (line["level"] == 0) & ~(
            (next_level > 0) & line["body"].rlike(_ATTRIBUTION)
        )

    return btrim(
        array_join(F.filter(lines, is_original)["body"], "\n"), lit(_WHITESPACE)
    )
