from reviewlens.session import new_output_dir, shared_root
from reviewlens.sources.sinks import path_exists


def test_output_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = new_output_dir(spark, "job"), new_output_dir(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    assert not path_exists(spark, first)
