"""Storage locations come from the session's checkpoint folder."""

from farewell.runtime import new_location, read_table, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_new_locations_are_unique_and_under_the_shared_folder(spark):
    a, b = new_location(spark, "job"), new_location(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_read_table_path(spark, small):
    assert read_table(spark, small + "/", "franchises").count() == 5
