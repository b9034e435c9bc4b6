"""Read and write campaign rules as JSON, so that learned or manually tuned thresholds can be passed to any job."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from cartwake.config import Rules, Wording
from cartwake.operators.tabulate import build_grid
from cartwake.sources.sinks import OutputFolder


def write_rules(spark: SparkSession, rules: Rules, output_dir: str, name: str) -> str:
    """Write the rules as JSON under `name` in the output directory and return the path."""
    path = OutputFolder(spark, output_dir).claim(name)
    build_grid(spark, value=[json.dumps(asdict(rules), ensure_ascii=False)]).write.mode(
        "overwrite"
    ).text(path)
    return path


def read_rules(spark: SparkSession, path: str) -> Rules:
    """Load `Rules` from a JSON object. Omitted fields use their defaults."""
    (json_text,) = spark.read.text(path, wholetext=True).first()
    settings = json.loads(json_text)
    settings["wording"] = Wording(**settings.get("wording", {}))
    return Rules(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
    )
