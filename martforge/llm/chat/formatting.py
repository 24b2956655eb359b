"""Format DataFrames of conversation turns, and parse and audit the formatted chats."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.chat.grammar import ChatTemplate, GrammarError, Turn
from martforge.llm.common.batches import map_rows
from martforge.runtime import spill

_SORT_COLUMNS = ["conv_id", "section", "part"]
_PART_SCHEMA = "section long, part long, formatted string, loss_spans array<struct<start long, end long>>"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a chat template. Other columns are ignored.

    Returns ``conv_id``, ``section``, ``part``, the ``formatted`` text and its ``loss_spans``: the parsed
    ``start`` and ``end`` code point offsets of the text of each turn whose role is in ``loss_roles``.

    Long conversations are split so they can be distributed across tasks. A section covers ``section_turns``
    turn numbers, and a part holds at most that many turns. To reassemble a conversation, concatenate its rows
    in section and part order. Most fit in a single part of section 0, flagged by the last column, ``is_whole``.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            *_, first_role, _ = first_row = next(section_rows)
            is_whole = section == 0 and first_role is not None
            turn_rows = (
                section_rows if first_role is None else chain([first_row], section_rows)
            )
            for part, indexed_rows in groupby(
                enumerate(turn_rows), lambda entry: entry[0] // section_turns
            ):
                source_turns = [
                    Turn(role, text) for _, (*_, role, text) in indexed_rows
                ]
                formatted = template.render(source_turns)
                parsed_turns = template.parse(formatted)
                if [entry.turn for entry in parsed_turns] != source_turns:
                    raise GrammarError(
                        f"Conversation {conv_id} does not read back as it was written."
                    )
                spans = [
                    (start, end)
                    for turn, start, end in parsed_turns
                    if turn.role in loss_roles
                ]
                yield conv_id, section, part, formatted, spans, is_whole

    sectioned_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(turn div {section_turns}, {2**63 - 1}) AS section",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    # Flag split conversations with a sentinel row. Its null turn and role make it sort first in section 0.
    sentinels_df = (
        sectioned_df.groupBy("conv_id")
        .agg(F.expr(f"bool_or(section != 0) OR count(*) > {section_turns} AS is_split"))
        .where("is_split")
        .selectExpr("conv_id", "0L AS section")
    )
    sorted_df = (
        sectioned_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return map_rows(
        sorted_df, render_partition, f"conv_id long, {_PART_SCHEMA}, is_whole boolean"
    )


def parse_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per turn: ``conv_id``, ``section``, ``part``, ``place`` (index in part), ``role`` and ``text``."""

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *part_key, formatted in rows:
            yield from (
                (*part_key, index, *entry.turn)
                for index, entry in enumerate(template.parse(formatted))
            )

    schema = (
        "conv_id long, section long, part long, place long, role string, text string"
    )
    return map_rows(
        chats_df.select("conv_id", "section", "part", "formatted"),
        parse_partition,
        schema,
    )


def audit_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted text and compute counts and SHA-256 digests per conversation.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Unsplit conversations are audited without
    a shuffle. Digests must be computed in order, so the parts of a split conversation are shuffled to a
    single task and streamed one at a time.
    """

    def audit_parts(parts: Iterable[tuple]) -> tuple:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, formatted, spans in parts:
            for (role, text), *_ in template.parse(formatted):
                turns_digest.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(formatted[span["start"] : span["end"]])
                for span in spans
            )
            loss_digest.update(loss_text.encode())
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + len(formatted)
        return (
            n_turns,
            turns_digest.hexdigest(),
            loss_chars,
            loss_digest.hexdigest(),
            formatted_chars,
        )

    def audit_unsplit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for is_whole, conv_id, *part in rows:
            yield (
                (conv_id, audit_parts([part]), *[None] * len(part))
                if is_whole
                else (conv_id, None, *part)
            )

    def audit_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, *audit_parts(parts))
            for conv_id, parts in groupby(rows, itemgetter(0))
        )

    parts_df = chats_df.select("is_whole", *_SORT_COLUMNS, "formatted", "loss_spans")
    staged_df = spill(
        map_rows(
            parts_df,
            audit_unsplit,
            f"conv_id long, audit struct<{_AUDIT_SCHEMA}>, {_PART_SCHEMA}",
        )
    )
    split_df = (
        staged_df.where("audit IS NULL")
        .drop("audit")
        .repartition("conv_id")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    unsplit_df = staged_df.where("audit IS NOT NULL").select("conv_id", "audit.*")
    return unsplit_df.union(
        map_rows(split_df, audit_split, f"conv_id long, {_AUDIT_SCHEMA}")
    )
