"""Erase users from all tables under a storage root and restate its reports."""

from functools import partial

from pyspark.sql import DataFrame

from dripmeter.concurrency import run_concurrently
from dripmeter.plans.backfill import backfill_state_and_reports
from dripmeter.plans.store import Store, user_digest
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import save


def erase_users(store: Store, users: DataFrame, new_root: Location) -> Store:
    """Rebuild ``store`` under ``new_root`` without ``users``, and exclude them from future loads.

    Even a few users are spread across nearly all files, so every table is rewritten. The old root
    is not modified and stays available until the new one is complete. The caller is responsible for
    decommissioning it and for redacting the files in its input folder, which is not copied.
    """
    if store.journal.unfinished_days():
        raise StorageError(
            f"finish the last run of {store.root.path} before erasing users"
        )
    new_store = Store(new_root)
    new_store.require_new()
    days = store.journal.days()
    import_date = store.journal.opened_on()
    skip_resends = store.journal.skips_resends()

    digests = (
        users.select(user_digest().alias("digest"))
        .dropna()
        .union(store.erased_digests())
    )
    save(digests.distinct(), new_store.erased_users)
    copy_tasks = [
        partial(target.fill_from, source, new_store.without_erased)
        for source, target in zip(store.dated_tables(), new_store.dated_tables())
        if source.days()
    ]
    if import_date:
        new_store.begin_opening(import_date, skip_resends)
        imported_state = new_store.without_erased(store.states.read(import_date))
        copy_tasks.append(
            partial(new_store.states.replace, import_date, imported_state)
        )
    new_store.begin_run(days, skip_resends)
    run_concurrently(store.spark, copy_tasks)
    backfill_state_and_reports(new_store)
    return new_store
