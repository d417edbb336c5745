import re
from pathlib import Path

from tests.support import data_folder


def test_readme_examples_run(spark, capsys, monkeypatch):
    monkeypatch.setattr("tallyloom.runtime.build_session", lambda master: spark)
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    exec(
        "\n".join(re.findall("```python\n(.*?)```", readme, re.DOTALL)),
        {"data": data_folder("sf0.001")},
    )
    output = capsys.readouterr().out
    assert all(header in output for header in ("avg_playtime", "place", "q75"))
