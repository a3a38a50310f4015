"""A plain-Python statement of request parsing and validation, used as a brute-force check."""

from __future__ import annotations

import json
import math
import re

REQUIRED = ["Region", "State", "Area", "City", "Consumer_profile", "Product_category", "Product_type",
            "Claim_Value", "Service_Centre", "Product_Age", "Purchased_from", "Call_details", "Purpose"]
ALLOWED = {
    "Region": ["North", "South", "East", "West", "North East"],
    "Area": ["Urban", "Rural"],
    "Consumer_profile": ["Business", "Personal"],
    "Product_category": ["Entertainment", "Household"],
    "Product_type": ["TV", "AC"],
    "Purchased_from": ["Manufacturer", "Dealer", "Online"],
    "Purpose": ["Claim", "Complaint", "Inquiry"],
}
CHECKS = [("Claim_Value", "number", 0, 100000), ("Product_Age", "integer", 0, 3650),
          ("Service_Centre", "integer", 10, 20), ("Call_details", "number", 0, 30)]


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            if "_" in v:
                return None
            return float(v)
        except ValueError:
            return None
    return None


def _integer(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return float(int(v))
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return float(int(v))
    return None


def failures(claim):
    if not isinstance(claim, dict):
        return [f"missing {k}" for k in REQUIRED], REQUIRED
    missing = [k for k in REQUIRED if k not in claim]
    if missing:
        return [f"missing {k}" for k in missing], missing
    out = []
    for name, kind, lo, hi in CHECKS:
        x = _number(claim[name]) if kind == "number" else _integer(claim[name])
        if x is None:
            out.append(f"{name} must be a valid {kind}")
        elif math.isnan(x) or x < lo or x > hi:
            out.append(f"{name} must be between {lo} and {hi}")
    for name, allowed in ALLOWED.items():
        v = claim.get(name)
        if not (isinstance(v, str) and v in allowed):
            out.append(f"{name} must be one of: {allowed}")
    return out, []


def claim_error(claim):
    fails, missing = failures(claim)
    if missing:
        return f"Missing required features: {missing}"
    if fails:
        return "Validation errors: " + "; ".join(fails)
    return None


def parse(body):
    """(is_batch, claims or None, parse error)."""
    if body is None:
        return False, None, "No data provided"
    try:
        data = json.loads(body)
    except ValueError:
        return False, None, "No data provided"
    if not isinstance(data, dict) or not data:
        return False, None, "No data provided"
    if "claims" in data:
        claims = data["claims"]
        if not isinstance(claims, list) or not claims:
            return True, None, "Claims must be a non-empty list"
        return True, claims, None
    return False, [data], None


def validate_request(body):
    is_batch, claims, err = parse(body)
    if err:
        return is_batch, 0, 0, False, err
    errors = [claim_error(c) for c in claims]
    bad = [(i, e) for i, e in enumerate(errors, 1) if e]
    if not bad:
        return is_batch, len(claims), 0, True, None
    if not is_batch:
        return is_batch, 1, 1, False, errors[0]
    return is_batch, len(claims), len(bad), False, "Validation errors: " + "; ".join(f"Claim {i}: {e}" for i, e in bad)
