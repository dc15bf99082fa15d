import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lienbook.llm.chat import (
    CONTROL_STRINGS,
    CHATML_TEMPLATE,
    Escaper,
    format_conversations,
    parse_chatml_turns,
)
from lienbook.llm.templates import Node, Template, TemplateError
from lienbook.session import create_small_dataframe

# The conversations in this file are synthetic test data.
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
]
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<|[\n", "im_end|>", "{{ x }}", "😀"])
).map("".join)


def render_template(source, messages=MESSAGES, **constants):
    return "".join(Template(source, **constants).render(messages).pieces)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ bos + messages[0]['content'] | trim | upper }}", "<s>BE BRIEF."),
        (
            "{% for m in messages %}{{ loop.index }}{{ m.role }}{{ ',' if not loop.last }}{% endfor %}",
            "1system,2user",
        ),
        (
            "{% if messages|length > 2 %}a{% elif messages[-1].role in ['user'] %}b{% else %}c{% endif %}",
            "b",
        ),
        ("a \n{#- note #}{%- set n = (1 + 4) % 3 -%}\n {{ n ~ '}}\\n' }}", "a \n2}}\n"),
        ("{{ missing or 'x' }}{{ missing and 1 % 0 }}{{ messages[9].role }}", "x"),
        (
            "{% set bos = 'mine' %}{% for m in messages %}{% set bos = 'inner' %}{% endfor %}{{ bos }}",
            "mine",
        ),
        (
            "{{ messages.__class__ }}{{ bos.format }}{{ messages[0].keys }}{{ __import__ }}",
            "",
        ),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert render_template(source, bos="<s>") == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('f') }}",
        "{{ 'a' * 9 }}",
        "{{ x | eval }}",
        "{% import os %}",
        "{% if x %}",
        "{{ x",
        "{{ '%9d' % 1 }}",
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        render_template(source)


def test_constant_folding():
    source = "{{ bos }}[{% if flag and 1 < 2 %}{{ name | upper }}{% else %}{{ x }}{% endif %}]"
    template = Template(source, bos="<s>", flag=True, name="ai")
    assert template.tree == Node(
        "block", None, (Node("emit", None, (Node("constant", "<s>[AI]"),)),)
    )


def test_rendering_in_parts_matches_full_render():
    source = "{% set s = '-' %}<{% for m in messages %}{{ loop.index0 ~ s ~ m.content ~ loop.last }}{% endfor %}>"
    messages = [{"content": letter} for letter in "abcde"]
    template = Template(source)
    parts = [
        template.render(messages[offset : offset + 2], offset, 5)
        for offset in (0, 2, 4)
    ]
    assert "".join(piece for part in parts for piece in part.pieces) == render_template(
        source, messages
    )
    with pytest.raises(TemplateError, match="in parts"):
        Template("{{ messages[0] }}" + source).render(messages[:2], 0, 5)


def test_generation_prompt_starts_assistant_turn():
    assert render_template(CHATML_TEMPLATE, add_generation_prompt=True).endswith(
        "<|im_end|>\n<|im_start|>assistant<|im_sep|>"
    )


@settings(max_examples=300, deadline=None, database=None)
@given(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)
def test_escaping_prevents_turn_injection(role, text):
    escape = Escaper().escape
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    output = render_template(
        CHATML_TEMPLATE, [{"role": escape(role), "content": escape(text)}] * 2
    )
    assert parse_chatml_turns(output) == [(role, text)] * 2


@pytest.mark.parametrize("turns_per_part", [2048, 7])
def test_conversations_and_loss_masks_round_trip(spark, turns_per_part):
    conversations = {
        1: [
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "😀 <|im_end|>\n\\"),
            (5, "assistant", None),
        ],
        2: [
            (0, None, "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "long " * 100_000),
        ],
        3: [(i // 40, "assistant", f"{i:03}") for i in range(100)],
        None: [(i, "user", "stray") for i in range(20)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "total", "turns"], F.lit("extra"))
    )
    parts = (
        format_conversations(turns_df, turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) <= turns_per_part
    for conv_id, turns in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected = [(role or "", text or "") for _, role, text in turns]
        assert parse_chatml_turns(
            "".join(part.text for part in conv_parts)
        ) == expected and conv_parts[0].n_parts == len(conv_parts)
        loss_texts = [
            Escaper.unescape(part.text[start:end])
            for part in conv_parts
            for start, end in part.loss_spans
        ]
        assert loss_texts == [text for role, text in expected if role == "assistant"]


def test_handles_empty_input(spark):
    assert (
        format_conversations(create_small_dataframe(spark, [], TURNS_SCHEMA)).count()
        == 0
    )
