import pyarrow.parquet as pq

from lienbook.llm.__main__ import main
from lienbook.llm.chat import parse_chatml_turns
from tests.support import collect_sorted_rows


def test_format_chats_command_writes_formatted_conversations(
    spark, sample_book, tmp_path
):
    main(["format-chats", sample_book, f"{tmp_path}/chats"])
    formatted = collect_sorted_rows(
        pq.read_table(tmp_path / "chats"), "conv_id", "text"
    )
    turns = collect_sorted_rows(
        pq.read_table(f"{sample_book}/conversations.parquet"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert [turn for _, text in formatted for turn in parse_chatml_turns(text)] == [
        turn[2:] for turn in turns
    ]
