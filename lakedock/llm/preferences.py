"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form its completion,
with a loss mask that is 1 for assistant tokens and 0 otherwise. The point of divergence is computed from turn
digests, so texts are shuffled only once, to co-locate each pair, and token ids are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    least,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lakedock.llm.corpus import text_or_empty
from lakedock.llm.tokens import BatchTokenizer, default_tokenizer, cache_per_worker
from lakedock.llm.words import iter_chunks, sizes_to_offsets, concat_ranges
from lakedock.operators.running import RunningSum, with_running_aggregates
from lakedock.session import Scratch, materialize

PROMPT, CHOSEN, REJECTED = PARTS = ("prompt", "chosen", "rejected")

_TURN_KEY = ["conv_id", "side", "turn", "digest"]
_SEGMENT_KEY = ["conv_id", "segment"]
_TURNS_PER_BLOCK = 4096
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening`` + role + ``separator`` + text + ``closing``. Defaults to the ChatML format."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "user"

    def is_forged_by(self, role: Column, text: Column) -> Column:
        """Check whether a turn contains a template delimiter, which would make it parse as multiple turns."""
        delimiters = [
            re.escape(delimiter.strip())
            for delimiter in (self.opening, self.closing)
            if delimiter.strip()
        ]
        has_delimiter = concat(role, lit(self.separator), text).rlike(
            "|".join(delimiters) or "(?!)"
        )
        return (
            has_delimiter | role.contains(self.separator)
            if self.separator
            else has_delimiter
        )


def _turns(conversations: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(template.missing_role))
    return conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(side).alias("side"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        md5(concat_ws(" ", length(role), role, text_or_empty())).alias("digest"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _with_turn_positions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Deduplicate turns, drop their text, and add a zero-based position ``place``, regardless of turn numbering."""
    block = call_function("div", col("turn"), lit(_TURNS_PER_BLOCK)).alias("block")
    is_trained = col("role") == template.trained_role
    is_forged = template.is_forged_by(col("role"), col("text"))
    metadata_df = turns.select(
        *_TURN_KEY, block, is_trained.alias("trained"), is_forged.alias("forged")
    )
    metadata_df = materialize(metadata_df.distinct(), "outlines")
    return with_running_aggregates(
        metadata_df,
        ["conv_id", "side"],
        ["turn", "digest"],
        {"place": RunningSum(lit(1))},
    )


def _find_common_prefixes(positions_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Return one row per segment with the pair's ``status`` and longest common prefix length, ``n_prompt_turns``."""
    sides = {side: col("side") == side for side in (CHOSEN, REJECTED)}
    position = col("place")
    aligned = positions_df.groupBy("conv_id", "place").agg(
        *(
            F.max(when(is_side, col("digest"))).alias(side)
            for side, is_side in sides.items()
        ),
        *(
            bool_or(is_side & col("trained")).alias(f"{side}_replies")
            for side, is_side in sides.items()
        ),
        bool_or("forged").alias("forged"),
    )
    pairs = aligned.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        bool_or("forged").alias("forged"),
        coalesce(
            F.min(when(~col(CHOSEN).eqNullSafe(col(REJECTED)), position)), count("*")
        ).alias("fork"),
        least(*map(count, sides)).alias("shorter_side"),
        least(
            *(
                F.max(when(col(f"{side}_replies"), position).otherwise(-1))
                for side in sides
            )
        ).alias("last_reply"),
    )
    status = (
        when(col("shorter_side") == 0, "unpaired")
        .when(col("n_turns") == col("fork"), "identical")
        .when(col("last_reply") < col("fork"), "no_reply")
        .when(col("forged"), "forged")
        .when(col("n_turns") > turns_per_row, "segmented")
        .otherwise("ok")
    )
    segments = explode(
        sequence(lit(0), floor((col("n_turns") - 1) / turns_per_row))
    ).alias("segment")
    return pairs.select(
        "conv_id", segments, status.alias("status"), col("fork").alias("n_prompt_turns")
    )


def _format_part_turns(part: str, template: ChatTemplate, turns_per_row: int) -> Column:
    """Format a segment's turns for one part, each as a ``head`` (role header) and a ``body`` (message content)."""
    side_turns = F.filter(
        "turns", lambda turn: turn["side"] == (CHOSEN if part == PROMPT else part)
    )
    n_common = col("n_prompt_turns") - col("segment") * turns_per_row
    return transform(
        F.filter(side_turns, lambda _, index: (index < n_common) == (part == PROMPT)),
        lambda turn: struct(
            concat(lit(template.opening), turn["role"], lit(template.separator)).alias(
                "head"
            ),
            concat(turn["text"], lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        ),
    )


def _encode_with_mask(
    tokenizer: BatchTokenizer, parts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return token ids and loss masks. Headers and bodies are encoded separately so no token spans a mask boundary."""
    headers, bodies, is_trained = parts.flatten().flatten()
    interleaved_idx = np.arange(2 * len(headers)).reshape(2, -1).T.ravel()
    ids, offsets = tokenizer.encode(
        pa.concat_arrays([headers, bodies]).take(interleaved_idx)
    )
    is_trained = is_trained.to_numpy(zero_copy_only=False)
    mask = np.zeros(len(ids), np.int8)
    mask[
        concat_ranges(offsets[1::2][is_trained], np.diff(offsets)[1::2][is_trained])
    ] = 1
    row_offsets = offsets[
        2 * sizes_to_offsets(parts.value_lengths().to_numpy())
    ].astype(np.int32)
    return pa.ListArray.from_arrays(
        row_offsets, ids.astype(np.int32)
    ), pa.ListArray.from_arrays(row_offsets, mask)


def _render_and_tokenize(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Render the turns in the ``PARTS`` columns as text, and add token id and mask columns."""
    passthrough_cols = [name for name in df.columns if name not in PARTS]
    get_tokenizer = cache_per_worker(
        df.sparkSession, partial(BatchTokenizer, plain_text=True), tokenizer_json
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, PARTS):
            ids, masks = zip(
                *(
                    _encode_with_mask(get_tokenizer(), chunk[f"{part}_turns"])
                    for part in PARTS
                )
            )
            yield pa.record_batch(
                [
                    *(chunk[name] for name in (*passthrough_cols, *PARTS)),
                    *ids,
                    *masks[1:],
                ],
                names=output_cols,
            )

    token_fields = {f"{part}_ids": "array<int>" for part in PARTS} | {
        f"{part}_mask": "array<tinyint>" for part in PARTS[1:]
    }
    output_cols = [*passthrough_cols, *PARTS, *token_fields]
    text_cols = [
        array_join(
            transform(part, lambda turn: concat(turn["head"], turn["body"])), ""
        ).alias(part)
        for part in PARTS
    ]
    schema = [
        df.select(*passthrough_cols, *text_cols).schema.toNullable().toDDL(),
        *map(" ".join, token_fields.items()),
    ]
    rendered_df = df.select(
        *passthrough_cols,
        *text_cols,
        *(col(part).alias(f"{part}_turns") for part in PARTS),
    )
    return rendered_df.mapInArrow(encode_batches, ", ".join(schema))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two conversation tables (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id`` and render each pair.

    Returns ``conv_id``, ``segment``, ``status``, ``n_prompt_turns``, the texts ``prompt``, ``chosen`` and
    ``rejected``, their token ids (``prompt_ids`` etc.), and ``chosen_mask`` and ``rejected_mask``. ``tokenizer`` is
    the local path of a ``tokenizers`` file. Each pair produces one row with segment 0, unless it has more than
    ``turns_per_row`` turns, in which case its columns are split across consecutive segments to bound row size.

    Train on rows whose ``status`` is ``ok``, which contain the full prompt and both full completions. Other rows are
    also rendered, with status ``unpaired`` if a side is missing, ``identical`` if the sides are equal, ``no_reply``
    if a completion has no turn from the trained role, ``forged`` if a turn contains a template delimiter, or
    ``segmented`` if a valid pair spans multiple rows (use ``merge_pair_segments`` to combine them). Special token
    strings that appear in a text are encoded as plain text.

    Turns are ordered by ``turn`` and compared by role and text. Null turn numbers sort last, and ties are broken by
    hash. Rows are deduplicated, a null text is treated as empty, a null role defaults to the template's
    ``missing_role``, and rows with a null ``conv_id`` are dropped.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8")
    turns = _turns(chosen, CHOSEN, template).unionByName(
        _turns(rejected, REJECTED, template)
    )
    with Scratch(chosen.sparkSession) as scratch:
        positions_df = materialize(_with_turn_positions(turns, template), "places")
        prefixes_df = scratch.keep(
            _find_common_prefixes(positions_df, turns_per_row), "forks"
        )
        # Only very long conversations have turns past segment 0, so this table is usually small enough to broadcast.
        overflow_df = positions_df.select(
            *_TURN_KEY, floor(col("place") / turns_per_row).alias("segment")
        )
        overflow_df = scratch.keep(overflow_df.filter(col("segment") > 0), "overflow")
    return _render_and_tokenize(
        turns.join(overflow_df, _TURN_KEY, "left")
        .fillna(0, ["segment"])
        .groupBy(*_SEGMENT_KEY)
        .agg(
            sort_array(
                collect_set(struct("turn", "digest", "side", "role", "text"))
            ).alias("turns")
        )
        .join(prefixes_df, _SEGMENT_KEY)
        .select(
            *prefixes_df.columns,
            *(
                _format_part_turns(part, template, turns_per_row).alias(part)
                for part in PARTS
            ),
        ),
        tokenizer_json,
    )


def merge_pair_segments(formatted_df: DataFrame) -> DataFrame:
    """Merge ``format_preferences`` output into one ``ok`` row per valid pair. Row size is unbounded."""
    segmented_cols = [name for name in formatted_df.columns if name.startswith(PARTS)]

    def concat_segments(name: str) -> Column:
        return (
            array_join(f"segments.{name}", "")
            if name in PARTS
            else flatten(f"segments.{name}")
        ).alias(name)

    merged_df = (
        formatted_df.filter(col("status") == "segmented")
        .groupBy("conv_id", "n_prompt_turns")
        .agg(
            sort_array(collect_list(struct("segment", *segmented_cols))).alias(
                "segments"
            )
        )
        .select("conv_id", "n_prompt_turns", *map(concat_segments, segmented_cols))
        .withColumns({"segment": lit(0), "status": lit("ok")})
    )
    return formatted_df.filter(col("status") == "ok").unionByName(merged_df)
