import pytest

from feedtally.llm.__main__ import JOBS, main
from tests.compare import collect_rows
from tests.llm.corpus import make_typed_df


@pytest.mark.parametrize("job", JOBS)
def test_help_lists_job_arguments(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_save_option_writes_job_output(spark, tmp_path):
    # This chat turn is synthetic test data.
    turns_df = make_typed_df(
        spark,
        [(1, 0, "assistant", "Hello")],
        "conv_id bigint, turn bigint, role string, text string",
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    main(["formatted_conversations", str(tmp_path), "--save", f"{tmp_path}/chats"])
    ((text, (span,)),) = collect_rows(
        spark.read.parquet(f"{tmp_path}/chats"), "formatted", "loss_spans"
    )
    assert text[span.start : span.end] == "Hello"
