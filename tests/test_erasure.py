"""Tests that erasure deletes only the listed users' rows, however their ids are formatted."""

import pytest

from reelmill.cli import main
from reelmill.errors import InvalidInputError
from reelmill.jobs.erasure import PERSONAL_DATA_TABLES, erase_users
from reelmill.sources.tables import create_literal_df, table_path
from tests.made_up import STORED_FROM, write_data_folder


def test_erasure_preserves_other_rows_and_is_idempotent(spark, tmp_path):
    lines = ["", "17::7::3::1", "7e0::1::3::1", " +07.9 ::1::3::1", "7"]
    payloads = [
        '{"user_id": "7"',
        '{"user_id": 8}',
        '{"user_id": 7}',
        '{"a": 1, "user_id": "07"}',
    ]
    tables = {
        "rating_lines": list(enumerate(lines)),
        "topic_messages": [
            ("other", 0, offset, body, STORED_FROM)
            for offset, body in enumerate(payloads)
        ],
    }
    data_dir = write_data_folder(tmp_path / "data", tables)
    output_dir = tmp_path / "1"
    rerun_dir = tmp_path / "2"
    users = create_literal_df(spark, "user_id bigint", [(7,), (7,), (None,)])
    users.write.parquet(f"{tmp_path}/users")
    command = (
        f"erase --users {tmp_path}/users --tables {data_dir} --messages {data_dir}/topic_messages.parquet "
        f"--ratings {data_dir}/rating_lines.parquet --model {data_dir} --output {output_dir}"
    )
    assert main(command.split()) == 0

    output_paths = {name: table_path(output_dir, name) for name in tables}
    assert sorted(spark.read.parquet(output_paths["rating_lines"]).collect()) == [
        *enumerate(lines[:3])
    ]
    messages = spark.read.parquet(output_paths["topic_messages"]).orderBy("offset_no")
    assert [row.payload for row in messages.collect()] == payloads[:2]
    assert spark.read.parquet(table_path(data_dir, "rating_lines")).count() == len(
        lines
    )
    assert (
        erase_users(users, output_paths, str(rerun_dir))
        .filter("rows_before <> rows_after")
        .isEmpty()
    )


def test_rejects_non_empty_output_directory(spark, odd_dir):
    table_paths = {name: table_path(odd_dir, name) for name in PERSONAL_DATA_TABLES}
    with pytest.raises(InvalidInputError, match="not empty"):
        erase_users(
            create_literal_df(spark, "user_id bigint", [(7,)]), table_paths, odd_dir
        )
