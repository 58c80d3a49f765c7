import pytest

from larkspur.session import FileSystem, scratch_dir


def test_only_own_scratch_folders_are_deleted(spark, tmp_path):
    files, own = FileSystem(spark), scratch_dir(spark, "test")
    files.mkdirs(f"{own}/inner")
    files.delete_own(f"{own}/inner")
    assert files.exists(own) and not files.exists(f"{own}/inner")
    for foreign in (str(tmp_path), f"{own}-other", own.rsplit("/", 1)[0]):
        with pytest.raises(ValueError):
            files.delete_own(foreign)
    assert tmp_path.exists()
