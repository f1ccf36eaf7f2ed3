"""Test running a single corpus operator from the command line."""

import pytest

from ledgerloom.llm.__main__ import main
from tests.llm.corpus import write_data_dir
from tests.support.compare import assert_same_rows


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    args = [
        "exact-duplicates",
        write_data_dir(tmp_path, [(1, "a"), (2, "A"), (3, None)]),
        str(tmp_path / "out"),
    ]
    main(args)
    with pytest.raises(Exception, match="already exists"):
        main(args)
    assert_same_rows(
        spark.read.parquet(args[-1]).select("doc_id", "keep_id"),
        [(1, 2), (2, 2), (3, 3)],
    )
