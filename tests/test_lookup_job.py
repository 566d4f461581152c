import pytest

from rivulet.plans.people_jobs import occupation_counts_named


def test_occupation_counts_fail_on_unknown_codes(spark, sf001):
    with pytest.raises(Exception, match="unknown lookup key"):
        occupation_counts_named(spark, sf001).collect()


def test_occupation_counts_named_on_clean_codes(spark, scratch):
    # Made-up people and lookup tables whose codes are all known.
    people = [("1", "1100"), ("2", "4420"), ("3", "1100"), ("4", "1100"), ("5", "4420"), ("6", "9011")]
    spark.createDataFrame(people, "person_id string, occupation_id string").write.parquet(f"{scratch}/people.parquet")
    lookup = [("1100", "engineer"), ("4420", "nurse"), ("9011", "chef"), ("7250", "lawyer")]
    spark.createDataFrame(lookup, "occupation_id string, occupation_name string").write.parquet(f"{scratch}/occupations.parquet")
    got = [tuple(r) for r in occupation_counts_named(spark, scratch).collect()]
    assert got == [("1100", "engineer", 3), ("4420", "nurse", 2), ("9011", "chef", 1)]


def test_unknown_codes_fail_even_when_only_counted(spark, sf001):
    with pytest.raises(Exception, match="unknown lookup key"):
        occupation_counts_named(spark, sf001).count()
