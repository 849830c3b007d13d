"""What status requests and shipment events change, and the week's work in steps.

Expected values come from plain one-at-a-time processing of the same tables, or are worked out by
hand on rows made up for the test."""

from __future__ import annotations

import os

import pytest

from haulwise.operators import integrity
from haulwise.sources.tables import load


def values(df):
    """The set value of every changed cell."""
    out = {}
    for r in df.collect():
        key, (*_, value) = tuple(r[:3]), [None, *(v for v in r[3:] if v is not None)]
        assert key not in out
        out[key] = value
    return out


def differences(before, after, names):
    return {(table, key, c): row[c] for table, columns in names.items() for key, row in after[table].items() if key in before[table]
            for c in columns if row[c] != before[table][key][c]}


def test_settings_in_effect(spark):
    rows = [(1, "ArchiveDaysOld", "90"), (3, " archivedaysold", " 120 "), (2, "ArchiveDaysOld", "400"), (4, "TaxRate", "none"), (5, "Other", "1"), (6, "DefaultPaymentTerms", "-5")]
    settings = spark.createDataFrame(rows, "setting_id long, setting_key string, setting_value string")
    got = {r.setting_key: (r.effective_value, r.source) for r in integrity.settings_lookup(settings).collect()}
    assert len(got) == len(integrity.SETTINGS)
    assert got["ArchiveDaysOld"] == ("120", "setting") and got["TaxRate"] == ("0", "default")
    assert integrity.whole_setting(settings, "ArchiveDaysOld") == 120 and integrity.whole_setting(settings, "DefaultPaymentTerms") == 30
