"""Properties: laws of the cleaner on random text, results independent of partitioning, and plan shape."""

import random

import pytest

from farewell.functions import normalize_text
from farewell.plans import lookup, reactions, summary
from tests.conftest import rows_of

# Letters whose case mapping Java and Python agree on, plus the awkward
# punctuation and whitespace the rule is about.
ALPHABET = list("abcXYZéÉçÇöÖ'-,;:") + [" ", ".", ". ", "!", "?", '"', "\n", "\t", " ",
                                        "　", " ", "“", "”", "...", "  "]


def test_cleaner_keeps_its_laws_on_random_text(spark):
    rng = random.Random(7)
    cases = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    df = spark.createDataFrame([(c,) for c in cases], "q string")
    for raw, cleaned in df.select("q", normalize_text("q")).collect():
        assert cleaned[-1] in ".!?", raw
        assert not cleaned[0].isspace() and not cleaned[0].islower(), raw
        letters = [x for x in cleaned.lower() if x.isalpha()]
        assert letters == [x for x in raw.lower() if x.isalpha()], raw


@pytest.mark.parametrize("job", [lookup.vote_off_lookup, reactions.reaction_scoring,
                                 summary.season_summary])
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("job", [lookup.lookup_in_log_order, reactions.scored_reactions,
                                 reactions.cleaned_quotes, summary.summary_of_seasons])
def test_core_plans_stay_in_the_jvm(spark, small, job):
    df = job(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "vote_history.parquet" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            # Every window over rows names its partition keys.
            assert "], [], [" not in line, line


def test_vote_log_read_once_in_chain(spark, small):
    df = reactions.cleaned_quotes(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("vote_history.parquet") == 1
