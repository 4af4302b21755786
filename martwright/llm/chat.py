"""Format conversations as training windows that fit a token budget.

Window boundaries are chosen from prefix sums of the turns' token counts, so turns are never split.
Each window after the first starts with the system turn and a few history turns as context. Context
is excluded from the loss mask, so every assistant message is trained on exactly once.

Long conversations are split into sections that are formatted in parallel. Each section receives the
system turn and the preceding history, so a section boundary behaves like any other window boundary.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm import chat_template
from martwright.llm.arrays import slice_batches
from martwright.llm.frames import Batches, map_batches, text_or_empty
from martwright.llm.tokenization import Tokenizer
from martwright.operators.joins import lookup
from martwright.session import repartition_by_keys

ROWS_PER_BATCH = 256
LAST_SECTION = 2**63 - 1
# Row kinds in a section: a multi-section flag, turns copied in as context, and its own turns.
NOTICE, BORROWED, OWN = range(3)
WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "context_chars": pa.int64(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "ends_only_section": pa.bool_(),
    }
)
DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.binary(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.binary(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "digest": DIGEST_TYPE})
WINDOW_TEXT_SCHEMA = pa.schema(
    field for field in WINDOW_SCHEMA if field.name not in ("token_ids", "loss_mask")
)
TEXT_OR_DIGEST_SCHEMA = WINDOW_TEXT_SCHEMA.append(DIGEST_SCHEMA.field("digest"))


@dataclass(frozen=True)
class WindowBudget:
    """Token and history limits per window, and the section size in turn numbers."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


@dataclass(frozen=True)
class _Turn:
    conv_id: int | None
    section: int
    role: str
    kind: int
    pieces: list[str]
    ids: list[int]


# A window's (context turns, new turns).
_Span = tuple[list[_Turn], list[_Turn]]


def format_chats(
    turns: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per training window.

    ``section`` and ``window`` order a conversation's windows. The first ``context_chars`` code
    points of ``text`` are repeated context. ``loss_spans`` (code points) and ``loss_mask`` (tokens)
    cover the new assistant messages. ``SPECIAL_TOKENS`` get consecutive ids after the vocabulary.
    ``ends_only_section`` flags the last window of a single-section conversation.

    Text is never truncated: a turn that doesn't fit alongside the system turn gets its own window,
    flagged ``over_budget``. Null roles and texts are treated as empty, rows with a null ``conv_id``
    form one conversation, and null turn numbers sort last, without history. Rows with duplicate
    turn numbers are all kept, ordered by role and text. Empty input produces no windows, and other
    columns are ignored.
    """
    if not 0 <= budget.history_turns <= budget.section_turns:
        raise ValueError("The history must fit into one section.")
    sorted_turns = repartition_by_keys(
        _assign_sections(turns, budget), "conv_id", "section"
    ).sortWithinPartitions(
        "conv_id", "section", "kind", F.col("turn").asc_nulls_last(), "role", "text"
    )
    windows = map_batches(
        sorted_turns,
        partial(_format_batches, tokenizer, budget),
        from_arrow_schema(WINDOW_SCHEMA),
    )
    return windows.withColumn("over_budget", F.size("token_ids") > budget.max_tokens)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Parse the windows and compute digests of each conversation's turns and loss target text.

    Conversations that are complete and ordered within one partition are hashed map-side, which
    avoids shuffling their text. Hashing is sequential, so each remaining conversation is streamed
    through a single task in small batches. The result is independent of partitioning and row order.
    """
    texts = windows.select(*WINDOW_TEXT_SCHEMA.names)
    reduced = map_batches(
        texts, _digest_complete_conversations, from_arrow_schema(TEXT_OR_DIGEST_SCHEMA)
    )
    ordered = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    digests = map_batches(
        ordered, _digest_remaining_conversations, from_arrow_schema(DIGEST_SCHEMA)
    )
    hex_columns = {
        name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")
    }
    return digests.select("conv_id", "digest.*").withColumns(hex_columns)


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to sections, adding context and flag rows for multi-section conversations."""
    turn_number = F.col("turn").cast("bigint")
    section_size = F.lit(budget.section_turns)
    section = F.call_function(
        "div", turn_number - F.pmod(turn_number, section_size), section_size
    )
    own_turns = turns.select(
        F.col("conv_id").cast("bigint"),
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        F.coalesce(section, F.lit(LAST_SECTION)).alias("section"),
    )
    is_system = F.col("role") == "system"
    history = own_turns.where(
        ~is_system
        & (F.pmod("turn", section_size) >= section_size - budget.history_turns)
    )
    first_system_turn = F.min(F.struct("section", "turn", "role", "text")).alias(
        "system"
    )
    system_turns = own_turns.where(is_system).groupBy("conv_id").agg(first_system_turn)
    sections = own_turns.select("conv_id", "section").distinct()
    split_conversations = sections.groupBy("conv_id").count().where(F.col("count") > 1)
    split_sections = lookup(
        sections, split_conversations, "conv_id", "left_semi", null_safe=True
    )
    flag_rows = split_sections.select(
        "conv_id", F.lit(None), F.lit(""), F.lit(""), "section"
    )
    system_context = (
        lookup(split_sections, system_turns, "conv_id", null_safe=True)
        .where(F.col("section") > F.col("system.section"))
        .select("conv_id", "system.turn", "system.role", "system.text", "section")
    )
    context_turns = history.withColumn("section", F.col("section") + 1).union(
        system_context
    )
    return (
        own_turns.withColumn("kind", F.lit(OWN))
        .union(context_turns.select("*", F.lit(BORROWED)))
        .union(flag_rows.select("*", F.lit(NOTICE)))
    )


def _format_batches(
    tokenizer: Tokenizer, budget: WindowBudget, batches: Batches
) -> Batches:
    def iter_windows(turns: Iterator[_Turn]) -> Iterator[dict]:
        first = next(turns)
        is_only_section = first.kind != NOTICE
        spans = _iter_section_spans(
            chain([first], turns) if is_only_section else turns, budget
        )
        for window_index, (span, next_span) in enumerate(
            pairwise(chain(spans, [None]))
        ):
            end_flag = {"ends_only_section": is_only_section and next_span is None}
            yield _build_window(window_index, *span, tokenizer) | end_flag

    sections = groupby(
        _tokenize_turns(tokenizer, batches), attrgetter("conv_id", "section")
    )
    return _to_record_batches(
        (window for _, turns in sections for window in iter_windows(turns)),
        WINDOW_SCHEMA,
    )


def _marker_id(tokenizer: Tokenizer, marker: str) -> int:
    return tokenizer.size + chat_template.SPECIAL_TOKENS.index(marker)


def _tokenize_turns(tokenizer: Tokenizer, batches: Batches) -> Iterator[_Turn]:
    for batch in slice_batches(batches):
        rows = batch.to_pylist()
        rendered = [chat_template.render(row["role"], row["text"]) for row in rows]
        texts = [text for pieces in rendered for text in pieces[1::2]]
        flat_ids, offsets = tokenizer.encode(pa.array(texts))
        encoded = (
            flat_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        )
        for row, pieces in zip(rows, rendered):
            ids = [_marker_id(tokenizer, pieces[0])]
            for marker in pieces[2::2]:
                ids += [*next(encoded), _marker_id(tokenizer, marker)]
            yield _Turn(
                *itemgetter("conv_id", "section", "role", "kind")(row), pieces, ids
            )


def _iter_section_spans(
    turns: Iterator[_Turn], budget: WindowBudget
) -> Iterator[_Span]:
    """Process a section in chunks, since duplicate or null turn numbers make its size unbounded."""
    context = []
    while chunk := list(islice(turns, 2 * budget.section_turns + 1)):
        buffer = context + chunk
        yield from _iter_spans(buffer, budget)
        system_context = [turn for turn in buffer if turn.role == "system"][:1]
        recent_turns = buffer[max(len(buffer) - budget.history_turns, 0) :]
        history = [turn for turn in recent_turns if turn.role != "system"]
        context = [replace(turn, kind=BORROWED) for turn in system_context + history]


def _iter_spans(turns: list[_Turn], budget: WindowBudget) -> Iterator[_Span]:
    offsets = list(accumulate((len(turn.ids) for turn in turns), initial=0))
    system_index = next(
        (i for i, turn in enumerate(turns) if turn.role == "system"), len(turns)
    )
    start = sum(turn.kind == BORROWED for turn in turns)
    while start < len(turns):
        system_context = [turns[system_index]] if system_index < start else []
        available_tokens = (
            budget.max_tokens - 1 - sum(len(turn.ids) for turn in system_context)
        )
        # Trim history to fit the first new turn, and never extend it back past the system turn.
        min_index = max(
            start - budget.history_turns, system_index + 1 if system_context else 0
        )
        min_offset = max(
            offsets[start] - budget.history_tokens,
            offsets[start + 1] - available_tokens,
        )
        history_start = bisect_left(offsets, min_offset, min_index, start)
        end = max(
            start + 1,
            bisect_right(offsets, offsets[history_start] + available_tokens) - 1,
        )
        yield system_context + turns[history_start:start], turns[start:end]
        start = end


def _build_window(
    window_index: int,
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    tokenizer: Tokenizer,
) -> dict:
    pieces = [
        chat_template.BOS_TOKEN,
        *(piece for turn in context_turns for piece in turn.pieces),
    ]
    ids = [
        _marker_id(tokenizer, pieces[0]),
        *(token for turn in context_turns for token in turn.ids),
    ]
    context_chars = length = sum(map(len, pieces))
    loss_mask, loss_spans = [False] * len(ids), []
    for turn in new_turns:
        is_target = turn.role == "assistant"
        if is_target:
            start = length + len(turn.pieces[0])
            loss_spans.append({"start": start, "end": start + len(turn.pieces[1])})
        loss_mask += [False, *[is_target] * (len(turn.ids) - 2), False]
        ids += turn.ids
        pieces += turn.pieces
        length += sum(map(len, turn.pieces))
    return {
        "conv_id": new_turns[0].conv_id,
        "section": new_turns[0].section,
        "window": window_index,
        "text": "".join(pieces),
        "context_chars": context_chars,
        "loss_spans": loss_spans,
        "token_ids": ids,
        "loss_mask": loss_mask,
    }


def _group_by_conversation(
    batches: Batches,
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    return groupby(rows, itemgetter("conv_id"))


def _digest_complete_conversations(batches: Batches) -> Batches:
    def iter_digests_or_windows() -> Iterator[dict]:
        for conv_id, windows in _group_by_conversation(batches):
            while chunk := list(islice(windows, ROWS_PER_BATCH)):
                is_contiguous = all(
                    window["window"] == i for i, window in enumerate(chunk)
                )
                is_complete = is_contiguous and chunk[-1]["ends_only_section"]
                yield from (
                    [{"conv_id": conv_id, "digest": _compute_digest(chunk)}]
                    if is_complete
                    else chunk
                )

    return _to_record_batches(iter_digests_or_windows(), TEXT_OR_DIGEST_SCHEMA)


def _digest_remaining_conversations(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[dict]:
        for conv_id, rows in _group_by_conversation(batches):
            first = next(rows)
            yield {
                "conv_id": conv_id,
                "digest": first["digest"] or _compute_digest(chain([first], rows)),
            }

    return _to_record_batches(iter_digests(), DIGEST_SCHEMA)


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in chat_template.parse(
            window["text"][window["context_chars"] :]
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }


def _to_record_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
