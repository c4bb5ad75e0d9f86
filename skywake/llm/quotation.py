"""Reconstructs conversation threads by matching quoted text to its source message.

Mail archives and forum dumps often lack reply headers. Each message is parsed into nested quote
levels, and its quoted passages are normalised, hashed and joined to the messages that contain them
as unquoted text. The links form trees, which are split into reply chains, one per conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from skywake.functions.clock import truncating_divide
from skywake.llm.corpus import prevent_broadcast, deduplicate_by_id
from skywake.operators.as_of import as_of_join
from skywake.operators.ranking import first_per_group
from skywake.operators.skew import lookup_join, with_window_aggregates, salted_join
from skywake.sources.workspace import Materializer, scratch_tables, settled

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
_QUOTE_PREFIX_PATTERN = re.compile(r"[ \t]*>[> \t]*")
# Attribution lines ("... wrote:") added by mail clients in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:$"
)
# Everything except word characters, spaces, line feeds and sentence-ending punctuation.
_IGNORED_CHARS_PATTERN = re.compile(r"[^\w \n](?<![.!?](?=\s))")
_REPEATED_SPACES_PATTERN = re.compile("  +")
_PASSAGES_SCHEMA = "array<struct<depth: int, hash: bigint, chars: int>>"
_ARROW_PASSAGE_TYPE = pa.struct(
    {"depth": pa.int32(), "hash": pa.int64(), "chars": pa.int32()}
)


def build_conversations(
    messages: DataFrame, scope: str | None = None, min_chars: int = 32
) -> DataFrame:
    """Thread messages (``message_id``, ``sent_ms``, ``role``, ``text``) into conversations.

    A quoted passage is attributed to the latest earlier message that contains it unquoted, with
    ties broken by the greatest id. A message's parent is the source with the most matched text at
    its outermost resolvable quote level, so a reply to a missing message links to the one before
    it. The first reply to a parent continues its conversation; each later reply starts a new one.

    Returns each message's ``conversation_id`` (the id of the first message), zero-based ``turn``,
    ``message_id``, ``parent_id``, the ``quote_depth`` at which it quotes the parent, its ``role``,
    and its ``text`` with quotes and attribution lines removed.

    Messages with a null timestamp are never linked in either direction. A null or fully quoted
    text becomes empty. Rows with a null id are dropped, duplicate ids keep the row with the
    greatest text, and other columns are ignored.

    Args:
        messages: The messages, with timestamps in epoch milliseconds.
        scope: Optional column, such as a mailing list name, on which linked messages must match.
        min_chars: Minimum matched characters for a link, unless the whole quote level matches.
            Prevents a quoted stock phrase from linking to an unrelated message.
    """
    messages = deduplicate_by_id(messages, "message_id")
    with scratch_tables(messages.sparkSession) as materialize:
        links = materialize(
            _find_parent_messages(messages, scope, min_chars, materialize)
        )
        positions = prevent_broadcast(_compute_chain_positions(links, materialize))
        replies = prevent_broadcast(
            settled(links.join(positions, "message_id", "left"))
        )
    unquoted_text = arrow_udf(_extract_unquoted_texts, "string")("text").alias("text")
    turns = messages.select("message_id", "role", unquoted_text).join(
        replies, "message_id", "left"
    )
    return turns.select(
        coalesce("head", "message_id").alias("conversation_id"),
        coalesce("turn", lit(0)).alias("turn"),
        "message_id",
        "parent_id",
        col("depth").alias("quote_depth"),
        "role",
        "text",
    )


def format_turn(template: str = CHATML_TEMPLATE) -> Column:
    """Format ``role`` and ``text`` using a template with two ``%s``. A null role becomes "user"."""
    return format_string(template, coalesce("role", lit("user")), col("text"))


def render_chats(
    turns: DataFrame, template: str = CHATML_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Concatenate the turns from :func:`build_conversations` into each conversation's ``text``.

    Conversations longer than ``part_turns`` turns are split into rows with a zero-based ``part``.
    """
    parts = turns.groupBy(
        "conversation_id", truncating_divide("turn", part_turns).alias("part")
    )
    ordered = sort_array(
        collect_list(struct("turn", format_turn(template).alias("text")))
    )
    return parts.agg(
        count("*").alias("n_turns"), array_join(ordered["text"], "").alias("text")
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return the quote depth and content of each line, dropping attribution lines."""
    lines = []
    for line in text.split("\n"):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)
        lines.append(
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
    nonblank = [
        (i, depth, line.rstrip())
        for i, (depth, line) in enumerate(lines)
        if line.strip()
    ]
    attribution_indices = {
        index
        for (index, depth, line), (_, next_depth, _) in zip(nonblank, nonblank[1:])
        if next_depth > depth and _ATTRIBUTION_PATTERN.search(line)
    }
    return [
        line for index, line in enumerate(lines) if index not in attribution_indices
    ]


def _extract_unquoted_texts(texts: pa.Array) -> pa.Array:
    parsed = (parse_quote_levels(text.as_py() or "") for text in texts)
    unquoted = (
        "\n".join(line for depth, line in lines if depth == 0).strip()
        for lines in parsed
    )
    return pa.array(unquoted, pa.string())


def _iter_passages(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the quote depth, hash and length of each normalised line and sentence.

    Lines still match when quoted selectively, and sentences still match when re-wrapped.
    """
    for depth, block in groupby(parse_quote_levels(text.lower()), key=itemgetter(0)):
        cleaned = _IGNORED_CHARS_PATTERN.sub(" ", "\n".join(line for _, line in block))
        cleaned = cleaned.replace("!", ".").replace("?", ".")
        lines = cleaned.replace(".", " ")
        sentences = cleaned.replace("\n", " ").replace(".", "\n")
        for passage in _REPEATED_SPACES_PATTERN.sub(" ", f"{lines}\n{sentences}").split(
            "\n"
        ):
            if stripped := passage.strip():
                yield depth, xxhash.xxh3_64_intdigest(stripped.encode()) - 2**63, len(
                    stripped
                )


def _hash_passages(texts: pa.Array) -> pa.Array:
    passages = (sorted(set(_iter_passages(text.as_py() or ""))) for text in texts)
    return pa.array(passages, pa.list_(_ARROW_PASSAGE_TYPE))


def _find_parent_messages(
    messages: DataFrame, scope: str | None, min_chars: int, materialize: Materializer
) -> DataFrame:
    """Return the ``parent_id`` and quote ``depth`` for each message that has a parent."""
    parsed = materialize(
        messages.dropna(subset=["sent_ms"]).select(
            "message_id",
            "sent_ms",
            xxhash64(col(scope) if scope else lit(0)).alias("scope"),
            arrow_udf(_hash_passages, _PASSAGES_SCHEMA)("text").alias("passages"),
        )
    )
    passages = parsed.select("message_id", "sent_ms", "scope", inline("passages"))
    passages = passages.withColumn("hash", xxhash64("scope", "hash")).drop("scope")
    cutoff_ms = try_subtract("sent_ms", lit(1))
    quotes = passages.filter("depth > 0").withColumn("sent_ms", cutoff_ms).dropna()
    unquoted = passages.filter("depth = 0").select("hash", "sent_ms", "message_id")

    attributed = _with_quote_source(quotes, unquoted, materialize).repartition(
        "message_id"
    )
    scores = attributed.groupBy("message_id", "sent_ms", "depth", "source")
    scores = scores.agg(F.sum("chars").alias("chars"))
    scores = with_window_aggregates(
        scores, ["message_id", "depth"], {"quoted": F.sum("chars")}
    )
    meets_threshold = col("chars") >= least("quoted", lit(min_chars))
    candidates = scores.filter(col("source").isNotNull() & meets_threshold)
    best = first_per_group(
        candidates, ["message_id"], ["depth", desc("chars"), desc("source")]
    )
    return best.selectExpr(
        "message_id", "sent_ms", "depth", "source.message_id AS parent_id"
    )


def _with_quote_source(
    quotes: DataFrame, unquoted: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add each quoted passage's ``source``: the latest message containing it as of ``sent_ms``.

    Nearly all passages appear unquoted in a single message and are resolved with one equi-join.
    Only those in several messages, such as greetings, need the more expensive as-of join.
    """
    single_source = struct(
        *(F.max(name).alias(name) for name in ("sent_ms", "message_id"))
    )
    sources = unquoted.groupBy("hash").agg(
        count("*").alias("holders"), single_source.alias("holder")
    )
    joined = materialize(
        salted_join(quotes, prevent_broadcast(sources), ["hash"], "left")
    )
    is_ambiguous = zeroifnull("holders") > 1
    source = when(col("holder.sent_ms") <= col("sent_ms"), col("holder"))
    unambiguous = joined.filter(~is_ambiguous).select(
        *quotes.columns, source.alias("source")
    )

    ambiguous = joined.filter(is_ambiguous).select(*quotes.columns)
    candidates = materialize(
        lookup_join(unquoted, ambiguous.select("hash").distinct(), ["hash"], "inner")
    )
    return unambiguous.unionByName(
        as_of_join(ambiguous, candidates, ["hash"], "sent_ms", "source")
    )


def _compute_chain_positions(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute the chain ``head`` and ``turn`` of each first reply by pointer jumping.

    Each iteration doubles the jump distance, so a chain of length n takes log n iterations.
    Pending messages all point to different ancestors, so the join has no hot keys.
    """
    chains = materialize(
        first_per_group(links, ["parent_id"], ["sent_ms", "message_id"]).select(
            "message_id",
            col("parent_id").alias("head"),
            lit(1).cast("long").alias("turn"),
            lit(False).alias("done"),
        )
    )
    while not (pending := chains.filter("NOT done")).isEmpty():
        ancestors = chains.select(
            col("message_id").alias("head"), struct("*").alias("next")
        )
        updated = pending.join(prevent_broadcast(ancestors), "head", "left").select(
            "message_id",
            coalesce("next.head", "head").alias("head"),
            (col("turn") + coalesce("next.turn", lit(0))).alias("turn"),
            coalesce("next.done", lit(True)).alias("done"),
        )
        chains = materialize(chains.filter("done").unionByName(updated))
    return chains.drop("done")
