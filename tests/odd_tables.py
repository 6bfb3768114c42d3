"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed numbers, paths, tokens and JSON.
IDs have low cardinality, so ties, duplicate keys and IDs shared across accounts are frequent.
They are also skewed: one hot key per ID range accounts for about a third of the rows.
"""

import base64
import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from headroom.functions.targets import target_columns
from headroom.plans.recommendations import IMPACT_FIELDS, REPORTED_TYPES
from tests.support import Rows, date_days_ago

SHARDS = ("007", "10", "9", "a b%+/=", "")
NAMES = (
    "Brand",
    "brand",
    " padded ",
    "",
    'Ærø, "quoted"\n\\',
    "日本",
    "Ａ",
    "\U0001f600",
    None,
)
INVALID_NUMBERS = (
    "",
    "n/a",
    "1,200",
    "< 10%",
    "NaN",
    "Infinity",
    "1.5d",
    "0x10",
    "1e",
    "--",
    ".",
    None,
)
CURRENCIES = ("EUR", "USD", "JPY", "GBP", "eur", "XTS")
STATUSES = ("OPTED_IN", "OPTED_OUT")
AUTOMATIONS = (
    "TEXT_ASSET_AUTOMATION",
    "FINAL_URL_EXPANSION_TEXT_ASSET_AUTOMATION",
    "OTHER",
)


class _TableGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def id_up_to(self, max_id: int) -> int:
        return 1 if self.random() < 0.3 else self.randint(1, max_id)

    def account(self) -> int:
        return self.id_up_to(6)

    def owner(self, entity_id: int) -> int:
        return entity_id % 6 + 1 if self.random() < 0.93 else self.account()

    def day(self, window_days: int) -> date:
        boundary_offset = self.pick(-1, 0, 1, 6, 7, 8, 30, 31, 32, 37, 38, 100, 101)
        return date_days_ago(
            boundary_offset if self.random() < 0.2 else self.randint(0, window_days)
        )

    def snapshot(self) -> dict:
        return {"shard": self.choice(SHARDS), "ingest_date": self.day(40)}

    def dirty(self, value: float) -> str | None:
        if self.random() < 0.8:
            return str(value)
        return self.pick(
            f" {value} ", f"{value:e}", "0", "-0.0", *self.sample(INVALID_NUMBERS, 4)
        )

    def micros(self) -> int:
        return self.randint(1, 40) * 1_000_000

    def path(self, resource_type: str, resource_id: int) -> str | None:
        if self.random() < 0.85:
            return f"customers/1/{resource_type}/{resource_id}"
        return self.pick(
            None,
            "",
            "a/b/c",
            "a/b/c/",
            "///x",
            f"///0{resource_id}",
            f"///{resource_id}/e",
        )

    def json(self, value) -> str | None:
        text = json.dumps(value, indent=self.pick(None, 1))
        if self.random() < 0.85:
            return text
        return self.pick(
            None, "", "{}", "[]", "7", text[:-1], text[: len(text) // 2], text + " x"
        )

    def json_number(self, value: float):
        return self.pick(value, self.dirty(value))

    def targets(self, prefix: str) -> dict:
        return {
            name: self.dirty(
                self.pick(0, 0, 2, 3) * (1_000_000 if "micros" in name else 1.25)
            )
            for name in target_columns(prefix)
        }

    def result(self, window_days: int) -> dict:
        campaign_id = self.id_up_to(22)
        return {
            "customer_id": self.owner(campaign_id),
            "campaign_id": campaign_id,
            "segments_date": self.day(window_days)
            - timedelta(days=3 * (campaign_id % 6 == 2)),
            "segments_device": self.pick("MOBILE", "DESKTOP", None),
            "segments_ad_network_type": self.pick("SEARCH", None),
            "metrics_cost_micros": self.dirty(
                self.micros() * self.pick(*[1] * 20, -1, 50)
            ),
            "metrics_conversions": self.pick(0.0, 0.5, 1.0, 2.25, 7.0, None),
            "metrics_conversions_value": self.pick(0.0, 12.5, 80.0, 310.25, None),
            "metrics_impressions": self.pick(0, 10, 999, None),
            "shard": self.choice(SHARDS),
        }

    def ad_accounts(self) -> dict:
        return self.snapshot() | {
            "customer_id": self.id_up_to(5),
            "customer_descriptive_name": self.choice(NAMES),
            "customer_currency_code": self.pick(*CURRENCIES[:4], *CURRENCIES, None),
        }

    def campaigns(self) -> dict:
        campaign_id = self.id_up_to(24)
        budget_id = campaign_id % 12 if self.random() < 0.9 else self.id_up_to(14)
        strategy_path = (
            self.path("biddingStrategies", self.id_up_to(7))
            if campaign_id % 3 == 1
            else None
        )
        return self.snapshot() | {
            "campaign_id": campaign_id,
            "customer_id": self.owner(campaign_id),
            "campaign_name": self.choice(NAMES),
            "campaign_advertising_channel_type": self.pick("SEARCH", "VIDEO", None),
            "campaign_advertising_channel_sub_type": self.pick("UNSPECIFIED", "", None),
            "campaign_bidding_strategy_type": self.pick(
                "TARGET_CPA", "TARGET_CPA", None
            ),
            "campaign_campaign_budget": self.path("campaignBudgets", budget_id),
            "campaign_bidding_strategy": strategy_path,
        }

    def budgets(self) -> dict:
        budget_id = self.id_up_to(13)
        is_large_budget = budget_id % 4 == 3
        amount = self.pick(5, 5, 20, 45) * (100 if is_large_budget else 1)
        return self.snapshot() | {
            "campaign_budget_id": budget_id,
            "customer_id": self.owner(budget_id),
            "campaign_budget_name": self.choice(NAMES),
            "campaign_budget_amount_micros": self.dirty(amount * 1_000_000),
            "campaign_budget_total_amount_micros": self.dirty(self.micros()),
            "campaign_budget_delivery_method": self.pick("STANDARD", None),
            "campaign_budget_explicitly_shared": self.pick(True, False, None),
        }

    def budget_settings(self) -> dict:
        period = self.pick("DAILY", "CUSTOM_PERIOD", None)
        budget_id = self.pick(1, 2, 3, 5, 8, 9, 14)
        return self.snapshot() | {
            "campaign_budget_id": budget_id,
            "campaign_budget_period": period,
        }

    def campaign_settings(self) -> dict:
        settings = [
            {
                "assetAutomationType": automation_type,
                "assetAutomationStatus": self.choice(STATUSES),
            }
            for automation_type in self.sample(AUTOMATIONS, self.randint(1, 3))
        ]
        ai_max_flag = self.pick("true", "TRUE", "False", "yes", "1", " true", "", None)
        return self.snapshot() | {
            "campaign_id": self.id_up_to(20),
            "campaign_ai_max_setting_enable_ai_max": ai_max_flag,
            "campaign_asset_automation_settings": self.json(
                self.pick(settings, settings, settings[0])
            ),
        }

    def budget_options(self):
        def make_metrics() -> dict:
            metrics = {"costMicros": self.micros(), "conversions": self.randint(0, 4)}
            return {name: self.json_number(value) for name, value in metrics.items()}

        def make_option():
            impact = {"baseMetrics": make_metrics(), "potentialMetrics": make_metrics()}
            amount = self.json_number(self.randint(1, 5) * 1_000_000)
            option = {
                "budgetAmountMicros": amount,
                "impact": self.pick(*[impact] * 6, None, 7),
            }
            return self.pick(*[option] * 8, None, "text")

        options = [make_option() for _ in range(self.randint(0, 6))]
        return self.pick(*[options] * 5, None, {"not": "a list"})

    def recommendations(self) -> dict:
        rec_id = self.randint(1, 150)
        raw_tokens = (
            f"4100-1234567890-{rec_id**3}",
            f"1234567890x{rec_id}",
            f"ÿ{rec_id**9}",
        )
        token = base64.urlsafe_b64encode(raw_tokens[rec_id % 3].encode()).decode()
        token = (token, token.rstrip("="), f"{token[:5]} ~{token[5:]}", token[:13])[
            rec_id % 4
        ]
        prefix = "" if rec_id % 25 == 0 else "customers/123-456-7890/recommendations/"

        list_generator = _TableGenerator(rec_id)
        campaign_paths = [
            list_generator.path("campaigns", list_generator.id_up_to(26))
            for _ in range(4)
        ]

        def make_budget_payload() -> dict:
            fields = ("currentBudgetAmountMicros", "recommendedBudgetAmountMicros")
            amounts = {name: self.json_number(self.micros()) for name in fields}
            return amounts | {"budgetOptions": list_generator.budget_options()}

        def make_metrics(max_units: int) -> dict:
            fields = self.sample(list(IMPACT_FIELDS.values()), self.randint(5, 6))
            scales = {
                name: 7_000_000 if name == "costMicros" else 1.5 for name in fields
            }
            return {
                name: self.json_number(self.randint(0, max_units) * scales[name])
                for name in fields
            }

        def json_or_none(payload) -> str | None:
            return self.json(payload) if self.random() < 0.4 else None

        source_budget_path = self.path("campaignBudgets", self.id_up_to(16))
        move = {
            "excessCampaignBudget": source_budget_path,
            "budgetRecommendation": make_budget_payload(),
        }
        target_payload = {"recommendedTargetMultiplier": self.json_number(1.25)}
        impact = {"baseMetrics": make_metrics(20), "potentialMetrics": make_metrics(60)}
        return self.snapshot() | {
            "recommendation_resource_name": prefix + token,
            "recommendation_type": self.pick(
                *REPORTED_TYPES, "KEYWORD", "campaign_budget"
            ),
            "recommendation_campaign": self.path("campaigns", self.id_up_to(26)),
            "recommendation_campaigns": self.pick([], campaign_paths, None),
            "recommendation_impact": self.json(impact),
            "recommendation_campaign_budget_recommendation": json_or_none(
                make_budget_payload()
            ),
            "recommendation_marginal_roi_campaign_budget_recommendation": json_or_none(
                make_budget_payload()
            ),
            "recommendation_forecasting_campaign_budget_recommendation": json_or_none(
                make_budget_payload()
            ),
            "recommendation_move_unused_budget_recommendation": json_or_none(move)
            or json_or_none(move),
            "recommendation_raise_target_cpa_recommendation": json_or_none(
                target_payload
            ),
            "recommendation_lower_target_roas_recommendation": json_or_none(
                target_payload
            ),
        }

    def bid_strategies(self) -> dict:
        return self.targets("bidding_strategy") | {
            "bidding_strategy_id": self.id_up_to(5),
            "segments_date": date_days_ago(self.randint(1, 3)),
            "bidding_strategy_name": self.choice(NAMES),
            "bidding_strategy_type": self.pick("TARGET_CPA", "TARGET_ROAS", None),
            "from_manager_report": self.pick(True, False),
            "shard": self.choice(SHARDS[:3]),
        }

    def campaign_metrics(self) -> dict:
        shares = (0, 0.05, 0.1, 0.3, 0.4, 0.7, 1, 1.5)
        return self.targets("campaign") | {
            "campaign_id": self.id_up_to(20),
            "segments_date": self.day(45),
            "metrics_average_target_cpa_micros": self.dirty(
                self.pick(0, self.micros())
            ),
            "metrics_average_target_roas": self.dirty(self.pick(0, 0, 2.5)),
            "metrics_search_rank_lost_impression_share": self.dirty(
                self.choice(shares)
            ),
            "metrics_search_budget_lost_impression_share": self.dirty(
                self.choice(shares)
            ),
            "metrics_video_trueview_views": self.dirty(self.pick(0, 12, 2.5)),
            "shard": self.choice(SHARDS),
        }

    def campaign_stats(self) -> dict:
        row = self.result(50)
        return row | {
            "ingest_date": row["segments_date"] + timedelta(days=self.pick(0, 1, 2, 20))
        }

    def stats_deliveries(self) -> dict:
        row = self.result(4) | {
            "delivered_at": datetime.combine(date_days_ago(0), time(self.pick(3, 4, 9)))
        }
        if self.random() < 0.15:
            row[self.pick("customer_id", "campaign_id", "segments_date")] = None
        return row

    def fx_rates(self) -> dict:
        return {
            "rate_date": date_days_ago(self.randint(1, 40)),
            "base_currency": self.choice(CURRENCIES[:4]),
            "target_currency": self.pick("EUR", "EUR", "EUR", "USD"),
            "rate": self.pick(0.0, 0.5, 1.0, 1.25, 2.0, 4.0, 160.0),
        }

    def fx_feed(self) -> dict:
        age = self.pick(0, 1, self.randint(0, 60))

        def make_entry():
            day = str(date_days_ago(age + self.pick(0, 1, 2, 3, 29, 35)))
            valid_entry = {
                "date": day,
                "quote": self.choice(CURRENCIES),
                "rate": self.randint(0, 9) / 4,
            }
            malformed_field = self.pick(
                {
                    "date": self.pick(
                        "", None, "2025-02-30", "2025-6-1", f"{day}T00:00", 20250601
                    )
                },
                {"quote": self.pick("", None, 7, {"code": "USD"})},
                {"rate": self.pick("1.5", True, [1], *INVALID_NUMBERS)},
            )
            return self.pick(
                *[valid_entry] * 30, *[valid_entry | malformed_field] * 10, None, 5
            )

        entries = [make_entry() for _ in range(12)]
        return {
            "response_id": self.randint(0, 50) - 10 * age,
            "fetched_at": datetime.combine(date_days_ago(age), time(2)),
            "requested_base": self.pick("EUR", "EUR", "USD", "GBP"),
            "http_status": self.pick(200, 200, 200, 200, 500, None),
            "body": self.json(self.pick(*[entries] * 9, entries[0])),
        }

    def table(
        self, make_row: Callable[[], dict], max_rows: int, key_columns: Sequence[str]
    ) -> Rows:
        """Generate up to `max_rows` rows, deduplicated on `key_columns`."""
        rows = (make_row() for _ in range(max_rows))
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    def with_copies(self, rows: Rows) -> Rows:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    generator = _TableGenerator(seed)
    snapshot_key = ("shard", "ingest_date")
    daily_key = ("shard", "segments_date")
    table_specs = {
        "ad_accounts": (80, ("customer_id", *snapshot_key)),
        "campaigns": (400, ("campaign_id", "customer_id", *snapshot_key)),
        "budgets": (200, ("campaign_budget_id", "customer_id", *snapshot_key)),
        "budget_settings": (60, ("campaign_budget_id", *snapshot_key)),
        "campaign_settings": (120, ("campaign_id", *snapshot_key)),
        "recommendations": (500, ("recommendation_resource_name", *snapshot_key)),
        "bid_strategies": (
            40,
            ("bidding_strategy_id", "from_manager_report", *daily_key),
        ),
        "campaign_metrics": (1200, ("campaign_id", *daily_key)),
    }
    reports = {
        name: generator.table(getattr(generator, name), *spec)
        for name, spec in table_specs.items()
    }
    reports["campaign_stats"] = [generator.campaign_stats() for _ in range(2500)]
    reports["stats_deliveries"] = [generator.stats_deliveries() for _ in range(300)]
    return {
        **{name: generator.with_copies(rows) for name, rows in reports.items()},
        "fx_rates": generator.table(
            generator.fx_rates, 50, ("rate_date", "base_currency")
        ),
        "fx_feed": generator.table(generator.fx_feed, 80, ("response_id",)),
    }
