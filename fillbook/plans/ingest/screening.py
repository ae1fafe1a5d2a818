"""Shared validation step for ingesting downloaded history, so that gaps in it are reported."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillbook.plans.inputs import Inputs, Outputs
from fillbook.sources import pages
from fillbook.storage.scratch import materialize

log = logging.getLogger(__name__)


def validate_page_fills(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Quarantine and log invalid records, then return the sequenced downloaded fills."""
    responses = materialize(pages.parse_replies(inputs.table("fill_pages")), "replies")
    items = materialize(
        pages.parse_page_items(pages.get_latest_replies(responses)), "items"
    )
    quarantined = outputs.publish(
        "page_quarantine", pages.build_quarantine_rows(responses, items)
    )
    quarantined_count, rejected_item_count = quarantined.agg(
        F.count("*"), F.count("item_no")
    ).first()
    if quarantined_count:
        log.warning(
            "History may be partial: %d unreadable fetches and %d rejected items are in %s",
            quarantined_count - rejected_item_count,
            rejected_item_count,
            outputs.path("page_quarantine"),
        )
    return pages.sequence_fills(items)
