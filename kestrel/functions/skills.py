"""Skill tagging of job descriptions from a dictionary of labels and aliases.

Each label becomes one case-insensitive regular expression, its aliases joined by
alternation between Unicode word boundaries, with a space inside an alias matching one
or more white-space characters. Text holding both '<' and '>' is converted from HTML
first. The result is the sorted array of distinct matching labels; null text gives [].
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import html_to_text

# Skill labels and their aliases.
SKILL_ALIASES = {
    "Python": ["python", "py"],
    "R": ["r", "r programming"],
    "SQL": ["sql", "mysql", "postgresql", "postgres", "t-sql", "pl/sql", "mssql"],
    "SAS": ["sas"],
    "VBA": ["vba", "visual basic"],
    "Tableau": ["tableau"],
    "Power BI": ["power bi", "powerbi", "power-bi"],
    "Looker": ["looker"],
    "Qlik": ["qlik", "qliksense", "qlikview"],
    "Excel": ["excel", "advanced excel", "ms excel", "spreadsheet"],
    "AWS": ["aws", "amazon web services"],
    "Azure": ["azure", "microsoft azure"],
    "GCP": ["gcp", "google cloud"],
    "MongoDB": ["mongodb", "mongo"],
    "Oracle": ["oracle database", "oracle db"],
    "SQL Server": ["sql server", "mssql", "microsoft sql"],
    "Snowflake": ["snowflake"],
    "Pandas": ["pandas"],
    "NumPy": ["numpy"],
    "Spark": ["spark", "pyspark", "apache spark"],
    "ETL": ["etl"],
    "Airflow": ["airflow", "apache airflow"],
    "Statistics": ["statistics", "statistical analysis", "statistical modeling"],
    "Machine ***": ["machine ***", "ml"],
    "A/B Testing": ["a/b test", "ab test"],
    "Git": ["git", "github", "gitlab"],
    "Jira": ["jira"],
    "API": ["api", "rest api", "restful"],
}


def alias_regex(alias: str) -> str:
    """One alias as a Java regex: literal characters, spaces matching any white-space run."""
    return r"\s+".join(re.escape(part) for part in alias.split(" "))


def label_pattern(aliases: list[str]) -> str:
    """Case-insensitive Unicode pattern matching any alias between word boundaries."""
    return r"(?iU)\b(?:" + "|".join(alias_regex(a) for a in aliases) + r")\b"


def skill_text(col) -> Column:
    """The text skills are matched in: HTML converted only if it has both '<' and '>'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains("<") & c.contains(">"), html_to_text(c)).otherwise(c)


def skills_in_text(col, aliases: dict[str, list[str]] | None = None) -> Column:
    """Sorted distinct labels whose aliases occur in already converted text ([] for null).

    Each label's regex runs only on rows whose lower-cased text contains the first word of
    one of its aliases, a plain substring test that rules out most labels for most rows.
    """
    aliases = aliases or SKILL_ALIASES
    text = F.col(col) if isinstance(col, str) else col
    low = F.lower(text)
    hits = []
    for label, names in aliases.items():
        maybe = reduce(lambda a, b: a | b, [low.contains(n.split(" ")[0].lower()) for n in names])
        hits.append(F.when(maybe & text.rlike(label_pattern(names)), F.lit(label)))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(found)


def extract_skills(col, aliases: dict[str, list[str]] | None = None) -> Column:
    """Sorted distinct labels whose aliases occur in the (possibly HTML) text; [] for null."""
    return skills_in_text(skill_text(col), aliases)


def with_skills(df: DataFrame, col: str, out: str = "skills",
                aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Add the skills of text column ``col``. The HTML conversion runs in its own projection,
    so each row's text is converted once rather than once per label."""
    converted = df.withColumn("_skill_text", skill_text(col))
    return converted.withColumn(out, skills_in_text("_skill_text", aliases)).drop("_skill_text")
