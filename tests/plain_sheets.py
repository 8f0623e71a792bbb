"""Running the configured metrics row by row in plain Python, to compare the Spark runner with."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

LOCAL = dt.timedelta(hours=9)
HORIZONS = {"first_funnel": (4, 7, 10), "order_funnel": (4, 7, 10, 14)}


def rows(folder: str, name: str, key: str | None = None) -> list[dict]:
    """A table's rows; with ``key``, one for each of its values."""
    found = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return list({r[key]: r for r in found}.values()) if key else found


def day(moment: dt.datetime | None) -> dt.date | None:
    return None if moment is None else (moment + LOCAL).date()


def rate(part: int, whole: int) -> float:
    return round(part / whole * 1000) / 1000 if whole else 0.0


class Sheets:
    """The cells of all sheets, and the source tables that metrics read."""

    def __init__(self, folder: str):
        self.cells = {(c["sheet_name"], c["row_day"], c["block"], c["header"]): c["cell_value"] for c in rows(folder, "report_cells")}
        self.catalog = {c["coupon_id"]: c for c in rows(folder, "coupons")}
        self.issued = rows(folder, "issued_coupons", "issued_id")
        self.kinds = defaultdict(list)
        for h in rows(folder, "coupon_issues"):
            self.kinds[h["issued_id"]].append(h["issue_kind"])
        valid = [o for o in rows(folder, "purchases", "order_id") if o["kind"] == 0 and (o["status"] or 0) > 1 and o["user_id"] is not None and o["created_at"]]
        self.orders = defaultdict(list)
        for o in sorted(valid, key=lambda o: (o["created_at"], o["order_id"])):
            self.orders[o["user_id"]].append(day(o["created_at"]))
        self.users = rows(folder, "users")
        self.grants = [g for g in rows(folder, "point_grants") if g["status"] == 11]
        self.uses = rows(folder, "point_uses", "use_id")
        self.metrics = sorted(rows(folder, "tracked_metrics"), key=lambda m: (m["run_order"], m["metric_name"]))
        self.settings = {s["metric_name"]: s for s in rows(folder, "coupon_metric_settings")}

    def run(self, kinds: set[str]) -> dict:
        for metric in self.metrics:
            if metric["metric_type"] not in kinds:
                continue
            if metric["metric_type"] in ("used_amount", "using_rate"):
                if metric["coupon_ids"] is not None or metric["coupon_group_ids"] is not None:
                    self.coupon_metric(metric)
            elif metric["metric_type"] == "point_campaign":
                self.point_metric(metric)
            elif metric["metric_type"] == "first_funnel" or metric["n_funnel"]:
                self.funnel_metric(metric)
        return self.cells

    def write(self, metric: dict, at: dt.date, block: str | None, header: str, value: float) -> None:
        self.cells[metric["sheet_name"], at, block, header] = float(value)

    @staticmethod
    def window(metric: dict, prefix: str = "") -> list[dt.date]:
        start, end = metric[f"{prefix}start_day"], metric[f"{prefix}end_day"]
        return [start + dt.timedelta(i) for i in range((end - start).days + 1)]

    def category(self, metric: dict, coupon: dict, kind: str | None) -> str | None:
        own = self.settings.get(metric["metric_name"])
        if own is None:
            if coupon["coupon_id"] == 0:
                return None
            return "reissue" if kind == "REISSUE" else "premium" if (coupon["benefit"] or 0) >= 3000 else "basic"
        value = coupon[own["dimension"] or "coupon_id"]
        for rule in own["rules"]:
            if rule["dimension_value"] is not None and rule["dimension_value"] != value:
                continue
            if rule["issue_kind"] is not None and rule["issue_kind"] != kind:
                continue
            if rule["min_benefit"] is not None and (coupon["benefit"] is None or coupon["benefit"] < rule["min_benefit"]):
                continue
            return None if rule["category"] == "outlier" else rule["category"]
        return None

    def coupon_metric(self, metric: dict) -> None:
        """Each chosen coupon counts once per history row, in the category of its attributes."""
        spend, days = metric["metric_type"] == "used_amount", self.window(metric)
        dimension = (self.settings.get(metric["metric_name"]) or {}).get("dimension") or "coupon_id"
        counts, people, present = Counter(), defaultdict(set), set()
        for coupon in self.issued:
            listed = self.catalog.get(coupon["coupon_id"])
            if listed is None:
                continue
            coupon = coupon | {"coupon_group_id": listed["coupon_group_id"]}
            if metric["coupon_group_ids"] is not None:
                chosen = coupon["coupon_group_id"] in metric["coupon_group_ids"]
            else:
                chosen = coupon["coupon_id"] in metric["coupon_ids"]
            at, used = day(coupon["used_at"] if spend else coupon["issued_at"]), coupon["status"] == "USED"
            if not chosen or at not in days or spend and not used:
                continue
            for kind in self.kinds[coupon["issued_id"]]:
                name = self.category(metric, coupon, kind)
                if name is None:
                    continue
                present.add(name)
                if spend:
                    counts[at, name] += coupon["benefit"] or 0
                    continue
                counts[at, name, "issued_count"] += 1
                counts[at, name, "available_count"] += coupon["status"] == "AVAILABLE"
                counts[at, name, "used_count"] += used
                group = coupon[dimension], coupon["min_order_amount"], coupon["benefit"], kind
                if coupon["user_id"] is not None:
                    people[at, name, "all"].add((group, coupon["user_id"]))
                    if used:
                        people[at, name, "used"].add((group, coupon["user_id"]))
        known = {k[3 if spend else 2] for k in self.cells if k[0] == metric["sheet_name"]}
        for name in present & known:
            for at in days:
                if spend:
                    self.write(metric, at, None, name, counts[at, name])
                    continue
                for header in ("issued_count", "available_count", "used_count"):
                    self.write(metric, at, name, header, counts[at, name, header])
                self.write(metric, at, name, "usage_rate", rate(counts[at, name, "used_count"], counts[at, name, "issued_count"]))
                self.write(metric, at, name, "user_usage_rate", rate(len(people[at, name, "used"]), len(people[at, name, "all"])))

    def funnel_metric(self, metric: dict) -> None:
        if metric["metric_type"] == "first_funnel":
            pairs = [(day(u["created_at"]), self.orders.get(u["user_id"], [None])[0]) for u in self.users if u["level"] == 1]
        else:
            n = metric["n_funnel"]
            pairs = [(days[n - 1], days[n] if len(days) > n else None) for days in self.orders.values() if len(days) >= n]
        horizons = HORIZONS[metric["metric_type"]]
        for at in self.window(metric):
            gaps = [(after - begun).days if after else None for begun, after in pairs if begun == at]
            within = [sum(g is not None and g <= k for g in gaps) for k in horizons]
            if within[0]:
                self.write(metric, at, None, "cohort_size", len(gaps))
                for k, n in zip(horizons, within):
                    self.write(metric, at, None, f"within_{k}d", n)

    def point_metric(self, metric: dict) -> None:
        days, granted = self.window(metric), self.window(metric, "second_")
        recent = {g["grant_id"] for g in self.grants if days[0] - dt.timedelta(8) <= day(g["granted_at"]) <= days[-1]}
        uses = defaultdict(list)
        for u in self.uses:
            uses[u["grant_id"]].append(u["used_points"] or 0)
        for at in days:
            self.write(metric, at, None, "used_amount", sum(u["used_points"] or 0 for u in self.uses if day(u["used_at"]) == at and u["grant_id"] in recent))
        for at in granted:
            made = [g["grant_id"] for g in self.grants if day(g["granted_at"]) == at]
            spent = [uses[g] for g in made if g in uses]
            self.write(metric, at, None, "grant_granted_count", len(made))
            self.write(metric, at, None, "grant_used_count", len(spent))
            self.write(metric, at, None, "grant_used_amount", sum(map(sum, spent)))
            self.write(metric, at, None, "grant_usage_rate", rate(len(spent), len(made)))
