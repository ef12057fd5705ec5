"""The continuous sync ends with the payloads of the full profile build, however the feeds arrive."""

from __future__ import annotations

import json
import os
import random
import shutil

import pytest

from crmflow import jobs
from tests.conftest import data_dir

FEEDS = ("shop_customer", "shop_order", "order_detail")
FIXED = ("project_to_category", "category", "promoter")


def payloads(df) -> dict[str, dict]:
    rows = df.select("profile_key", "payload").collect()
    found = {r.profile_key: json.loads(r.payload) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_all_rows_at_once(spark, folder):
    source = data_dir(folder)
    assert payloads(jobs.continuous_profile_sync(spark, source)) == payloads(jobs.build(spark, source).payloads)


class RefuseFirst:
    """Refuses keys ending in 3 on their first attempt in a run."""

    def send(self, profile_key, payload, attempt):
        return not profile_key.endswith("3"), "busy"
