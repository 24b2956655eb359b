"""Round-trip tests for chat formatting and parsing. All turns are synthetic test data."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from martforge.llm.chat.formatting import audit_chats, format_chats, parse_chats
from martforge.llm.chat.grammar import ChatTemplate, GrammarError, Turn
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows
from tests.support.settings import largest_partition_share

TURNS = "conv_id long, turn long, role string, text string, section string, formatted string"
TAGGED = ChatTemplate(
    opening="<|start|>", separator="\n", closing="<|end|>", escape="~"
)
FRAGMENTS = [
    "#",
    "### ",
    "User",
    ": ",
    "</turn>",
    "</tu",
    "rn>",
    "\\",
    "\n",
    "@",
    "é",
    "%41",
]
FRAGMENTS += [TAGGED.opening, TAGGED.closing, TAGGED.escape]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED])
@given(
    turns=st.lists(
        st.builds(Turn, st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS),
        max_size=4,
    )
)
def test_render_parse_round_trip(template, turns):
    chat = template.render(turns)
    parsed = template.parse(chat)
    assert [entry.turn for entry in parsed] == turns
    assert [template.unescape(chat[start:end]) for _, start, end in parsed] == [
        turn.text for turn in turns
    ]


@pytest.mark.parametrize(
    ("text", "body"),
    [
        (r"C:\dir", r"C:\dir"),
        (r"C:\dir </turn>", r"C:\dir \</turn>"),
        (r"\### A: </turn>", r"\\\### A: \</turn>"),
    ],
)
def test_escapes_only_delimiter_conflicts(text, body):
    assert ChatTemplate().render([Turn("user", text)]) == f"### User: {body}</turn>\n"


@pytest.mark.parametrize(
    "chat",
    ["Hi", "### User: Hi", "### User: Hi</turn>", "### User: ### User: Hi</turn>\n"],
)
def test_rejects_malformed_chats(chat):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(chat)


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "😀</turn>\\" * 50_000
    rows = [
        *[
            (1, None, "assistant", "last"),
            (1, 1, "assistant", "b"),
            (1, 1, "assistant", "b"),
            (1, 1, "assistant", "a"),
        ],
        *[
            (1, -70, None, None),
            (None, 0, "tool", "{}"),
            (2, 0, "assistant", long_text),
        ],
    ]
    chats_df = format_chats(table(spark, TURNS, rows))

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert_same_rows(
        audit_chats(chats_df).drop("formatted_chars"),
        [
            (
                1,
                5,
                sha256_hex(
                    "\n\nassistant\na\nassistant\nb\nassistant\nb\nassistant\nlast\n"
                ),
                7,
                sha256_hex("abblast"),
            ),
            (None, 1, sha256_hex("tool\n{}\n"), 0, sha256_hex("")),
            (
                2,
                1,
                sha256_hex(f"assistant\n{long_text}\n"),
                len(long_text),
                sha256_hex(long_text),
            ),
        ],
    )


def test_large_conversation_is_split_across_partitions_and_preserves_order(
    spark, as_if_large
):
    rows = [(1, turn // 3, "user", f"{turn:05}") for turn in range(6_000)]
    chats_df = format_chats(table(spark, TURNS, rows), section_turns=16)
    assert largest_partition_share(chats_df) < 0.3
    assert [
        (row.role, row.text) for row in sorted(parse_chats(chats_df).collect())
    ] == [row[2:] for row in rows]


def test_split_conversations_are_flagged_and_match_unsplit_audit(spark):
    turns_by_conv = {
        1: [0, 1, 2, 3],
        2: [0, 1, 2, 3, 4],
        3: [0, 0, 1, 1, 1],
        4: [9],
        5: [0, None],
        None: [0, 40],
    }
    rows = [
        (conv_id, turn, "assistant", f"{turn}</turn>")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    short_sections_df, long_sections_df = (
        format_chats(table(spark, TURNS, rows), section_turns=size) for size in (4, 64)
    )
    assert_same_rows(short_sections_df.where("is_whole").select("conv_id"), [(1,)])
    assert_same_rows(
        long_sections_df.where("NOT is_whole").select("conv_id"), [(5,), (5,)]
    )
    assert_same_rows(audit_chats(short_sections_df), audit_chats(long_sections_df))


def test_empty_table(spark):
    assert audit_chats(format_chats(table(spark, TURNS, []))).count() == 0
