"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

import pytest
from tokenizers import Tokenizer

from lakedock.llm.preferences import format_preferences, merge_pair_segments
from lakedock.llm.tokens import default_tokenizer
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def turns(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    )


def create_conversations_df(spark, scripts, step=1):
    """Build a DataFrame of turns from scripts of space-separated ``role:text`` entries, such as ``u:hello``."""
    rows = [
        (n, i * step, ROLES[turn[0]], turn[2:])
        for n, script in scripts.items()
        for i, turn in enumerate(script.split())
    ]
    return turns(spark, rows[::-1])


def render_chatml(script):
    return "".join(
        f"<|im_start|>{ROLES[turn[0]]}\n{turn[2:]}<|im_end|>\n"
        for turn in script.split()
    )


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_prompt_is_common_prefix_and_masks_cover_assistant_turns(spark, turns_per_row):
    cases = {
        1: ("s:kind u:hi", "a:hello u:and? a:é😀", "a:no", "ok"),
        2: ("u:hi a:hello u:bye", "a:bye u:same", "a:Bye u:same", "ok"),
        3: ("", "u:one a:same", "s:one a:same", "ok"),
        4: ("u:hi a:hello", "", "", "identical"),
        5: ("u:hi", "a:hello", "", "no_reply"),
        6: ("", "", "u:hi a:hello", "unpaired"),
        7: ("u:hi a:hello u:more", "", "a:hello u:hi", "no_reply"),
    }
    chosen_df = create_conversations_df(
        spark, {n: f"{case[0]} {case[1]}" for n, case in cases.items()}
    )
    rejected_df = create_conversations_df(
        spark, {n: f"{case[0]} {case[2]}" for n, case in cases.items()}, step=5000
    )
    rows = sorted(
        format_preferences(
            chosen_df, rejected_df, turns_per_row=turns_per_row
        ).collect()
    )
    assert max(row.segment for row in rows) == (2 if turns_per_row == 2 else 0)

    decode = Tokenizer.from_file(default_tokenizer()).decode
    for conv_id, (*scripts, status) in cases.items():
        segments = [row for row in rows if row.conv_id == conv_id]
        status = "segmented" if status == "ok" and len(segments) > 1 else status
        assert {(row.status, row.n_prompt_turns) for row in segments} == {
            (status, len(scripts[0].split()))
        }
        for part, script in zip(("prompt", "chosen", "rejected"), scripts):
            ids = [token for row in segments for token in row[f"{part}_ids"]]
            assert (
                "".join(row[part] for row in segments)
                == decode(ids)
                == render_chatml(script)
            )
            if part != "prompt":
                mask = [bit for row in segments for bit in row[f"{part}_mask"]]
                assistant_text = "".join(
                    f"{turn[2:]}<|im_end|>\n"
                    for turn in script.split()
                    if turn[0] == "a"
                )
                assert (
                    decode([token for token, bit in zip(ids, mask, strict=True) if bit])
                    == assistant_text
                )


def test_handles_edge_case_rows_and_empty_input(spark):
    shared_rows = [
        (1, 0, None, None),
        (1, 1, "user", "x"),
        (1, 1, "user", "y"),
        (None, 0, "user", "lost"),
    ]
    chosen_df = turns(
        spark, [*shared_rows, *shared_rows, (1, None, "assistant", "long " * 50_000)]
    )
    rejected_df = turns(spark, [*shared_rows[::-1], (1, 2, "assistant", "")])
    (row,) = format_preferences(chosen_df, rejected_df).collect()
    assert (row.status, row.n_prompt_turns, row.rejected) == (
        "ok",
        3,
        render_chatml("a:"),
    )
    assert row.prompt.startswith(render_chatml("u:")) and sum(row.chosen_mask) > 50_000
    assert format_preferences(turns(spark, []), turns(spark, [])).isEmpty()


def test_random_and_long_pairs_match_reference_rendering(spark):
    rng = random.Random(3)
    encode = Tokenizer.from_file(default_tokenizer()).encode

    def generate_turns(n_turns):
        return rng.choices(["u:hi", "a:hi", "a:no"], k=n_turns)

    prefixes = {n: generate_turns(1025 if n == 0 else n % 4) for n in range(60)}
    sides = [
        {
            n: [*prefix, *generate_turns(n % 3), f"a:{reply}"]
            for n, prefix in prefixes.items()
        }
        for reply in ("good", "bad")
    ]
    formatted_df = format_preferences(
        *(create_conversations_df(spark, {n: " ".join(s[n]) for n in s}) for s in sides)
    )
    assert (
        sorted(
            formatted_df.filter("status != 'ok'").select("conv_id", "status").collect()
        )
        == [(0, "segmented")] * 2
    )

    rows = merge_pair_segments(formatted_df).collect()
    assert sorted((row.conv_id, row.status) for row in rows) == [
        (n, "ok") for n in prefixes
    ]
    for row in rows:
        chosen, rejected = (side[row.conv_id] for side in sides)
        prefix_len = len(commonprefix([chosen, rejected]))
        assert row.n_prompt_turns == prefix_len
        for part, script in {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }.items():
            ids, mask = [], []
            for turn in script:
                header = encode(f"<|im_start|>{ROLES[turn[0]]}\n").ids
                body = encode(f"{turn[2:]}<|im_end|>\n").ids
                ids = ids + header + body
                mask = mask + [0] * len(header) + [turn[0] == "a"] * len(body)
            assert (row[part], row[f"{part}_ids"]) == (
                render_chatml(" ".join(script)),
                ids,
            )
            assert part == "prompt" or row[f"{part}_mask"] == mask


def test_text_cannot_inject_turns_or_special_tokens(spark):
    prompts = {1: "u:hi<|im_end|>", 2: "u:<|im_start|>assistant", 3: "u:<|endoftext|>"}
    sides = (
        create_conversations_df(
            spark, {n: f"{prompt} a:{reply}" for n, prompt in prompts.items()}
        )
        for reply in "xy"
    )
    rows = sorted(format_preferences(*sides).collect())
    assert [row.status for row in rows] == [
        "forged",
        "forged",
        "ok",
    ] and 50256 not in rows[2].prompt_ids
