"""End-to-end tests that run each CLI command on Parquet input."""

import pytest

from tests.llm.support import documents, generate_text
from tillcast.llm import cli
from tillcast.llm.tokenizing import BYTE_BPE, PIECE_MODEL, get_tokenizer_path

# Command -> (output column, expected row count for three documents plus one duplicate).
EXPECTED = {
    "extract": ("n_chars", 4),
    "filter-quality": ("text", 3),
    "identify": ("lang_pred", 4),
    "deduplicate": ("text", 3),
    "fingerprint": ("tree", 4),
    "count": ("n_tokens", 4),
    "encode": ("ids", 4),
    "decode": ("decoded", 4),
    "pack": ("offsets", 1),
    "shard": ("slot", 4),
    "write-tokens": ("first_token", 1),
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("input") / "table")
    docs = documents(
        spark,
        [generate_text(1, 60), generate_text(2, 60), "Short.", generate_text(1, 60)],
    )
    docs.selectExpr("*", "text AS html", "array(64) AS ids").write.parquet(path)
    return path


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_writes_expected_output(spark, table, tmp_path, command):
    args = [command, table, f"{tmp_path}/output"]
    if "--vocabulary" in cli.COMMANDS[command][2]:
        args += [
            "--vocabulary",
            get_tokenizer_path(PIECE_MODEL if command == "count" else BYTE_BPE),
        ]
    assert cli.main(args) == 0
    column, expected_count = EXPECTED[command]
    output_df = spark.read.parquet(*map(str, tmp_path.glob("output/**/*.parquet")))
    assert output_df.dropna(subset=column).count() == expected_count


def test_error_lists_missing_columns(spark, tmp_path, caplog):
    spark.range(1).write.parquet(f"{tmp_path}/ids")
    assert cli.main(["deduplicate", f"{tmp_path}/ids", f"{tmp_path}/output"]) == 1
    assert "lacks required columns: doc_id, text" in caplog.text
