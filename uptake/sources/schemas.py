"""Declared schemas of the input tables.

Every read passes one of these, so a day partition stored as text is never
re-inferred as a date and a drifting file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_REF = "struct<descriptor:string>"

SCHEMAS: dict[str, str] = {
    "opportunities": "opportunity_id string, account_id string, selected_package string, warehouse string",
    "programme_registry": "account_id string, source string, first_seen_at timestamp_ntz, snapshot_date date",
    "entitlements": (
        "entitlement_id string, account_id string, customer_tenant_prefix string, deployment_status string, "
        "initial_go_live_date date"
    ),
    "deployment_versions": (
        "version_id string, deployment_id string, customer_id string, deployment_type string, "
        "deployment_phase string, overall_status string, deployment_partner_name string, product_area string, "
        "effective_start_date date, effective_end_date date, current_flag string"
    ),
    "accounts": (
        "sf_account_id string, billing_id string, account_name string, enterprise_size_group string, "
        "segment string, industry string, super_industry string, segment_size_l1 string, "
        "assumed_enterprise_go_live_date date"
    ),
    "tenants": (
        "sf_id string, sf_account_id string, billing_id string, tenant_name string, tenant_prefix string, "
        "tenant_type string, status string, tenant_start_date timestamp_ntz, tenant_expire_date timestamp_ntz"
    ),
    "deployments": (
        "sf_deployment_id string, customer_sf_account_id string, type string, phase string, "
        "overall_status string, product_area string, priming_partner_name string, "
        "deployment_start_date date, deployment_completion_date date"
    ),
    "tracker_events": (
        "time timestamp_ntz, tenant string, user_type string, change_tracker_wid string, wd_event_date string"
    ),
    "compare_events": (
        "time timestamp_ntz, tenant string, user_type string, tenant_compare_scope_wid string, "
        "wd_event_date string"
    ),
    "scopes": (
        "time timestamp_ntz, tenant_name string, user_type string, scope_id bigint, scope_external_id string, "
        "scope_selection_type string, common_request_id string, wd_env string, wd_event_date string"
    ),
    "scope_inputs": (
        "input_id string, input_type string, scope_id bigint, scope_external_id string, wd_env string, "
        "wd_event_date string"
    ),
    "migrations": (
        "time timestamp_ntz, time_start timestamp_ntz, time_end timestamp_ntz, event_id string, "
        "migration_id string, event_type string, source_object_type string, source_object_id string, "
        "user_type string, cc_tenant string, cc_billing_id string, wd_event_date string"
    ),
    "builds": (
        "time timestamp_ntz, customer_billing_id string, build_type string, build_status string, "
        "recipe_name string, target_tenant string, recipe_execution_tags array<string>, wd_event_date string"
    ),
    "load_requests": (
        "time timestamp_ntz, customer string, correlation_id string, originator string, "
        "implementation_type string, implementation_component string, wd_event_date string"
    ),
    "runs": (
        "time timestamp_ntz, implementation_type_name string, client_id string, wd_env_type string, "
        "transformation_time bigint, ws_time bigint, total_time bigint, instance_count bigint, "
        "wd_event_date string"
    ),
    "type_payloads": (
        "payload_id bigint, fetched_at timestamp_ntz, data array<struct<"
        f"implementationType:{_REF}, moduleName:string, OX20Enabled:boolean, migrateableBehavior:{_REF}, "
        f"specificTypes:array<{_REF}>, relatedNon_PrimaryTypes:array<{_REF}>, "
        f"implementationComponentsForImplementationType:array<{_REF}>, composite:boolean, "
        "implementationTypeIsEndOfLifeForVersion:boolean>>"
    ),
}

# Day-partitioned logs; their partition column is ``wd_event_date`` (yyyy-MM-dd text).
LOGS = (
    "tracker_events", "compare_events", "scopes", "scope_inputs", "migrations",
    "builds", "load_requests", "runs",
)


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])
