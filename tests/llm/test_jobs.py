import pytest

from tablewright import cli
from tablewright.llm.jobs import JOBS
from tablewright.llm.recipes import PIECE_MODEL
from tablewright.llm.tokenizer import get_tokenizer_path
from tablewright.sources.tables import Table
from tests.llm.corpus import prose
from tests.support import assert_same_rows, store

TABLE = Table(
    "everything",
    "doc_id bigint, text string, url string, html string, quality int, toxic int",
)
ROWS = [
    (i, prose(i % 5, 60), f"http://site{i % 2}.test/{i}", f"<p>{i}", 1, 0)
    for i in range(6)
]
TOKENIZER = "--tokenizer {tokenizer}"


@pytest.fixture
def run(spark, tmp_path):
    table_path = store(TABLE, ROWS, tmp_path / "table.parquet")

    def run_job(command: str, output_table: str, source_path: str = table_path):
        args = command.format(
            table=table_path, tokenizer=get_tokenizer_path(PIECE_MODEL), folder=tmp_path
        ).split()
        cli.main([*args, "--source", source_path, "--output", str(tmp_path)], JOBS)
        return spark.read.parquet(f"{tmp_path}/{output_table}")

    return run_job


@pytest.mark.parametrize(
    ("command", "written", "condition", "rows"),
    [
        ("extract", "texts", "text = doc_id", 6),
        ("urls --allow test --block site1.test/", "urls", "verdict = 'block'", 3),
        ("quality --labels {table}", "quality", "kept", 6),
        ("toxicity --labels {table} --categories toxic", "toxicity", "NOT toxic", 6),
        ("lines --min-documents 2", "without_common_lines", "text = ''", 2),
        ("copies --threshold 0.9", "without_copies", "true", 5),
        ("fingerprints --tuples 4", "fingerprints", "length(fingerprint) = 32", 6),
        (
            f"count {TOKENIZER} --cache {{folder}}/cache",
            "token_counts",
            "n_tokens > 60",
            6,
        ),
        (f"pack {TOKENIZER} --end-id 2", "sequences", "size(offsets) = 6", 1),
    ],
)
def test_job_writes_output_table(run, command, written, condition, rows):
    assert run(command, written).filter(condition).count() == rows


def test_encode_decode_round_trip(run, tmp_path):
    assert "text" not in run(f"encode {TOKENIZER}", "encoded").columns
    decoded_df = run(f"decode {TOKENIZER}", "decoded", f"{tmp_path}/encoded")
    assert_same_rows(decoded_df.select("doc_id", "text"), [row[:2] for row in ROWS])
