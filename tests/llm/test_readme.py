import re
from pathlib import Path

from claimlake import llm
from tests.llm.corpus import make_prose, write_corpus
from tests.support import collect_rows


def test_readme_example_runs(spark, tmp_path):
    write_corpus(
        tmp_path,
        pages=[
            (page_id, "u", f"<p>{make_prose(page_id % 3, 20)}") for page_id in range(6)
        ],
    )
    (example,) = re.findall(
        r"(?s)```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text("utf-8"),
    )
    exec(example.replace("/data/", f"{tmp_path}/"), {})
    ((offsets,),) = collect_rows(spark.read.parquet(f"{tmp_path}/sequences"), "offsets")
    assert len(offsets) == 3
