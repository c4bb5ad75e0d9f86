"""Tests for quote-based message threading. All messages and names are synthetic."""

from __future__ import annotations

import random
import textwrap

from skywake.llm.quotation import build_conversations, parse_quote_levels, render_chats
from tests.comparison import assert_same_rows
from tests.llm import made_up

SCHEMA = "message_id bigint, sent_ms bigint, role string, text string, list string"
QUESTION = "Does the ferry run in winter? I could not find a timetable anywhere."
ANSWER = "It runs until the river freezes over, usually in January."


def quoted(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_parses_quote_levels_and_strips_attribution_lines():
    text = "Hi\nOn Monday, Ann wrote:\n\n> Am 3. Mai schrieb Bo:\n>> old\n > > >older\nShe wrote:"
    expected = [(0, "Hi"), (0, ""), (2, "old"), (3, "older"), (0, "She wrote:")]
    assert parse_quote_levels(text) == expected


def test_builds_and_renders_example_thread(spark):
    missing_message = (
        f"{quoted(ANSWER)}\nThis message never reached the archive at all."
    )
    wrapped_question = textwrap.fill(QUESTION.upper(), 17)
    rows = [
        (1, 100, "user", QUESTION),
        (2, 200, "assistant", f"Ann wrote:\r\n{quoted(wrapped_question)}\n{ANSWER}"),
        (3, 300, "user", f"Thanks.\n\n{quoted(quoted(QUESTION))}\n{quoted(ANSWER)}"),
        (4, 300, None, f"{quoted(missing_message)}\nI agree."),
        (
            5,
            500,
            "user",
            "> Thanks. That is a quotation from some book or other.\nNice.",
        ),
        (6, 50, "user", f"{quoted(QUESTION)}\nSent before the question."),
        (7, None, "user", quoted(QUESTION)),
        (8, 600, "assistant", "> I agree.\nGood."),
    ]
    turns_df = build_conversations(made_up.table(spark, rows, SCHEMA))
    expected = [
        (1, 0, 1, None, None, "user", QUESTION),
        (1, 1, 2, 1, 1, "assistant", ANSWER),
        (1, 2, 3, 2, 1, "user", "Thanks."),
        (4, 0, 4, 2, 2, None, "I agree."),
        (4, 1, 8, 4, 1, "assistant", "Good."),
        (5, 0, 5, None, None, "user", "Nice."),
        (6, 0, 6, None, None, "user", "Sent before the question."),
        (7, 0, 7, None, None, "user", ""),
    ]
    assert_same_rows(turns_df, expected)
    chats_df = render_chats(
        turns_df.filter("conversation_id < 5"), "%s: %s|", part_turns=2
    )
    expected = [
        (1, 0, 2, f"user: {QUESTION}|assistant: {ANSWER}|"),
        (1, 1, 1, "user: Thanks.|"),
        (4, 0, 2, "user: I agree.|assistant: Good.|"),
    ]
    assert_same_rows(chats_df, expected)


def test_reconstructs_threads_with_long_chain_and_high_fan_out(either_spark):
    rng, num_messages = random.Random(15), 400
    ids = rng.sample(range(10**6), num_messages)
    bodies = [
        f"{made_up.generate_text(rng, 20_000 if n == 9 else 8)}."
        for n in range(num_messages)
    ]
    parents = [None, *range(70)]
    parents += [
        rng.choice([None, 3, rng.randrange(n)]) for n in range(71, num_messages)
    ]
    rows, expected, turn_keys = [], [], {}
    for n, parent in enumerate(parents):
        lines = [bodies[n]]
        if parent is not None:
            lines.append(quoted(bodies[parent]))
            lines += (
                []
                if parents[parent] is None
                else [quoted(quoted(bodies[parents[parent]]))]
            )
        is_first_reply = parent is not None and parents.index(parent) == n
        turn_keys[n] = (
            (turn_keys[parent][0], turn_keys[parent][1] + 1)
            if is_first_reply
            else (ids[n], 0)
        )
        rows.append((ids[n], n * 7000, "user", "\n".join(lines)))
        expected.append(
            (*turn_keys[n], ids[n], None if parent is None else ids[parent], bodies[n])
        )
    turns_df = build_conversations(made_up.table(either_spark, rows, SCHEMA))
    assert_same_rows(turns_df.drop("quote_depth", "role"), expected)


def test_quote_links_to_latest_prior_duplicate_in_same_scope(spark):
    rows = [(n, ms, "user", QUESTION, "a") for n, ms in [(1, 1), (2, 5), (3, 5)]]
    rows += [(4, 6, "user", QUESTION, None), (5, 9, "user", QUESTION, "a")]
    rows += [
        (6, 9, "user", quoted(QUESTION), "a"),
        (7, 9, "user", quoted(QUESTION), "b"),
    ]
    turns_df = build_conversations(made_up.table(spark, rows, SCHEMA), scope="list")
    assert_same_rows(
        turns_df.dropna(subset=["parent_id"]).select("message_id", "parent_id"),
        [(6, 3)],
    )


def test_links_replies_when_quoted_text_is_a_hot_key(either_spark):
    questions = [(2 * n, 9000 * n, "user", QUESTION) for n in range(150)]
    replies = [
        (n + 1, ms + 8000, "assistant", f"{quoted(QUESTION)}\n{n}")
        for n, ms, *_ in questions
    ]
    turns_df = build_conversations(
        made_up.table(either_spark, questions + replies, SCHEMA)
    )
    links_df = turns_df.dropna(subset=["parent_id"]).select("message_id", "parent_id")
    assert_same_rows(links_df, [(n + 1, n) for n, *_ in questions])


def test_handles_edge_case_rows(spark):
    rows = [(1, 1, "user", QUESTION)] * 2 + [
        (None, 2, "user", QUESTION),
        (2, None, None, None),
    ]
    rows += [(3, 5, "user", quoted(QUESTION)), (4, -(2**63), "user", quoted(QUESTION))]
    messages_df = made_up.with_conflicting_columns(made_up.table(spark, rows, SCHEMA))
    turns_df = build_conversations(
        messages_df.selectExpr("*", "9 AS turn", "9 AS parent_id")
    )
    expected = [(1, 0, 1, QUESTION), (1, 1, 3, ""), (2, 0, 2, ""), (4, 0, 4, "")]
    assert_same_rows(
        turns_df.select("conversation_id", "turn", "message_id", "text"), expected
    )


def test_empty_table_produces_no_chats(spark):
    assert (
        render_chats(build_conversations(made_up.table(spark, [], SCHEMA))).count() == 0
    )
