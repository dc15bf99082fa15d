"""Format conversations for training with a compiled chat template, escaped control strings and a loss mask."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lienbook.llm.columns import null_to_empty, split_by_id, with_prefix_sums
from lienbook.llm.templates import Template
from lienbook.operators.skew import broadcast_if_small
from lienbook.storage.scratch import materialize_to_scratch

# The strings that common chat models treat as control tokens.
CONTROL_STRINGS = (
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

CHATML_TEMPLATE = """
{%- for message in messages -%}
    {{ '<|im_start|>' ~ message.role ~ '<|im_sep|>' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ '<|im_end|>\\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}<|im_start|>assistant<|im_sep|>{% endif -%}
"""

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL
)
_FORMATTED_SCHEMA = "part long, n_parts long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_PARTS_PER_BATCH = 256


class Escaper:
    """Escapes control strings by inserting a backslash after their first character. Doubles existing backslashes."""

    def __init__(self, control_strings: Sequence[str] = CONTROL_STRINGS):
        if any(len(text) < 2 or "\\" in text for text in control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_char_patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        ]
        self._pattern = re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no control strings."""
        return self._pattern.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text, regardless of which control strings were escaped."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    template: Template | None = None,
    escaper: Escaper | None = None,
    *,
    turns_per_part: int = 2048,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, using :data:`CHATML_TEMPLATE` by default.

    Output columns are ``conv_id``, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans`` (character offsets).
    Each conversation produces one row unless it exceeds ``turns_per_part`` turns. Longer ones are split into parts that
    are rendered independently and concatenate to the full text, so no task holds an unbounded conversation.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicates are kept. A null role or text becomes
    an empty string, and rows with a null ``conv_id`` form a single conversation. Other columns are ignored.
    """
    template, escape = (
        template or Template(CHATML_TEMPLATE),
        (escaper or Escaper()).escape,
    )
    schema = StructType(
        [
            StructField("conv_id", turns_df.schema["conv_id"].dataType),
            *StructType.fromDDL(_FORMATTED_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_part(row: dict) -> dict:
        messages = [
            {"role": escape(turn["role"]), "content": escape(turn["text"])}
            for turn in row["turns"]
        ]
        total_turns = row["total"] or len(messages)
        rendered = template.render(messages, row["part"] * turns_per_part, total_turns)
        counts = {
            "n_parts": -(-total_turns // turns_per_part),
            "n_turns": len(messages),
        }
        return (
            row
            | counts
            | {"text": "".join(rendered.pieces), "loss_spans": rendered.generated}
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PARTS_PER_BATCH):
                rows = batch.slice(offset, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [render_part(row) for row in rows], arrow_schema
                )

    message_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    df = turns_df.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *message_cols
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*df.columns[1:])))
    parts_df = (
        _assign_parts(df, turns_per_part)
        .groupBy("conv_id", "part", "total")
        .agg(sorted_turns.alias("turns"))
    )
    return parts_df.mapInArrow(render_batches, schema)


def parse_chatml_turns(text: str) -> list[tuple[str, str]]:
    """Parse a conversation formatted with :data:`CHATML_TEMPLATE` into unescaped (role, text) pairs."""
    return [
        (Escaper.unescape(role), Escaper.unescape(content))
        for role, content in _CHATML_TURN_PATTERN.findall(text)
    ]


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each row's ``part`` index and, for multi-part conversations, the ``total`` turn count."""
    totals_df = (
        df.groupBy("conv_id")
        .agg(F.count("*").alias("total"))
        .where(F.col("total") > turns_per_part)
    )
    single_part_cols = {
        "part": F.lit(0).cast("long"),
        "total": F.lit(None).cast("long"),
    }
    if not totals_df.count():
        return df.withColumns(single_part_cols)
    totals_df = materialize_to_scratch(totals_df, "long-conversations")
    long_df, short_df = split_by_id(df, totals_df.select("conv_id"))
    offsets_df = with_prefix_sums(
        totals_df, ["conv_id"], start=F.col("total")
    ).withColumnRenamed("conv_id", "long_id")
    numbered_df = with_prefix_sums(long_df, df.columns, place=F.lit(1)).join(
        broadcast_if_small(materialize_to_scratch(offsets_df, "conversation-starts")),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
    )
    multi_part_df = numbered_df.selectExpr(
        *df.columns, f"(place - start) div {turns_per_part} AS part", "total"
    )
    return short_df.withColumns(single_part_cols).unionByName(multi_part_df)
