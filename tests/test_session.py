"""Tests that the caller's session config is left unchanged and takes precedence over defaults."""

from dripmeter.session import with_defaults
from tests.support.settings import override_conf

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_defaults_apply_only_to_unset_keys_and_do_not_modify_original_session(spark):
    with override_conf(spark, SHUFFLE_PARTITIONS_KEY, "5"):
        conf_before = spark.conf.getAll
        new_session = with_defaults(
            spark, {SHUFFLE_PARTITIONS_KEY: "3", OPEN_COST_KEY: "1k"}
        )
        assert spark.conf.getAll == conf_before
    assert (
        new_session.conf.get(SHUFFLE_PARTITIONS_KEY),
        new_session.conf.get(OPEN_COST_KEY),
    ) == ("5", "1k")
