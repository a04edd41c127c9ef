"""Fault injection helpers that interrupt a job at critical points."""

import shutil
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner, method):
    """Patch `method` to raise InterruptedError, and assert that the block exits with that error."""

    def interrupt(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, method, interrupt)
        yield


@contextmanager
def stopped_overwrite(dataset, done, lost=None):
    """Simulate a failure partway through a partition overwrite.

    Only rows matching `done` are written. The `lost` partition, if given, is deleted.
    """
    original_overwrite = dataset._overwrite

    def partial_overwrite(df, emptied_partitions):
        original_overwrite(df.filter(done), [])
        if lost:
            shutil.rmtree(f"{dataset.path}/{lost}")
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dataset, "_overwrite", partial_overwrite)
        yield
