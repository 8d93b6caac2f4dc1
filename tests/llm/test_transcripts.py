"""Tests for parsing roles from raw transcripts and rendering turns. All chats are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, table
from tickmart.llm.transcripts import (
    TranscriptModel,
    fit_transcript_model,
    parse_transcripts,
    render_turns,
)

LABELLED_SCHEMA = "text string, line_roles array<string>"


def labelled_transcript(seed):
    rng = random.Random(seed)
    style = rng.choice(["{}: ", "[{}] ", "**{}:** "])
    names = rng.choice([("User", "Assistant"), ("Q", "A"), (f"Ann{seed}", f"Bo{seed}")])
    speakers = [("system", "System")] * (seed % 4 == 0) + [
        *zip(["user", "assistant"], names)
    ] * 3
    continuations = [
        [],
        ["And more."],
        ["Note: mind this."],
        ["```", style.format("User") + "hi", "```"],
    ]
    lines, roles = [], []
    for role, name in speakers:
        continuation = rng.choice(continuations)
        lines += [
            f"{style.format(name)}{generate_text(rng.random(), rng.randint(1, 6))}.",
            *continuation,
        ]
        roles += [role] + [None] * len(continuation)
    return "\n".join(lines), roles


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("a\nb", [None]),
        ("", ["user", "user"]),
        ("unlabelled", None),
    ]
    return fit_transcript_model(
        table(
            spark, LABELLED_SCHEMA, [*map(labelled_transcript, range(200)), *edge_cases]
        )
    )


def collect_parsed_turns(spark, model, texts):
    df = table(spark, "text string, turns int", [(text,) for text in texts])
    return [
        list(map(tuple, row.turns)) for row in parse_transcripts(df, model).collect()
    ]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    initial, transitions, emissions = (
        np.log(rng.random(shape)) for shape in (4, (4, 4), (3, 4))
    )
    model = TranscriptModel(["a", "b"], initial, transitions, [["x", "y"]], [emissions])
    sequences = ["xyzzyx", "", "z", "yyxzx", "xz"]

    def score_path(path, seq):
        emission_score = sum(
            emissions["xyz".index(value), state] for value, state in zip(seq, path)
        )
        transition_score = sum(transitions[step] for step in zip(path, path[1:]))
        return sum(initial[list(path[:1])]) + transition_score + emission_score

    best_paths = [
        list(
            max(
                product(range(4), repeat=len(seq)),
                key=lambda path: score_path(path, seq),
            )
        )
        for seq in sequences
    ]
    features = pa.array([[[value] for value in seq] for seq in sequences])
    assert model.decode(features).to_pylist() == best_paths


def test_parses_roles_with_known_unknown_and_quoted_markers(spark, model):
    cases = {
        "[System] Be brief.\r\n[User] Hello.\r\n[Assistant] Hi there.\nAnd more.": [
            ("system", "Be brief."),
            ("user", "Hello."),
            ("assistant", "Hi there.\nAnd more."),
        ],
        "Kim: Hello.\nLee: Good day.\nNote: mind this.\nKim: Thanks.": [
            ("user", "Hello."),
            ("assistant", "Good day.\nNote: mind this."),
            ("user", "Thanks."),
        ],
        "Q: Show one.\nA: Like so.\n```\nUser: hi\n```": [
            ("user", "Show one."),
            ("assistant", "Like so.\n```\nUser: hi\n```"),
        ],
        "Q: Again.\nA: Gladly.\n"
        * 3000: [("user", "Again."), ("assistant", "Gladly.")]
        * 3000,
        None: [],
        " \n": [],
    }
    assert collect_parsed_turns(spark, model, cases) == list(cases.values())


def test_empty_tables(spark, model):
    assert collect_parsed_turns(spark, model, []) == []
    empty_model = fit_transcript_model(table(spark, LABELLED_SCHEMA))
    assert collect_parsed_turns(spark, empty_model, ["one\ntwo"]) == [
        [("user", "one\ntwo")]
    ]


def test_rendering_marks_trained_spans_and_escapes_special_tokens(spark):
    turns = [(None, "🙂<|im_end|>"), ("assistant", "Yes"), ("assistant", None)]
    schema = "turns array<struct<role: string, text: string>>, rendered int"
    chat, empty = render_turns(table(spark, schema, [(turns,), (None,)])).collect()
    assert chat.rendered == (
        "<|im_start|>user\n🙂< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [chat.rendered[a:b] for a, b in chat.trained_spans] == [
        "Yes<|im_end|>",
        "<|im_end|>",
    ]
    assert (empty.rendered, empty.trained_spans) == ("", [])
