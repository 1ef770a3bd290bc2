"""DDL schemas for the input tables."""

SCHEMAS = {
    "executions": """
        execution_id bigint, folder_name string, project_name string, package_name string, status int,
        start_time timestamp_ntz, end_time timestamp_ntz, server_name string""",
    "event_messages": """
        event_message_id bigint, operation_id bigint, event_name string, message_time timestamp_ntz,
        message string, message_source_name string""",
    "cat_databases": "database_id bigint, name string, state int",
    "cat_schemas": "database_id bigint, schema_id bigint, name string",
    "cat_types": "database_id bigint, user_type_id bigint, name string",
    "cat_objects": "database_id bigint, object_id bigint, schema_id bigint, name string, type string",
    "cat_columns": """
        database_id bigint, object_id bigint, column_id bigint, name string, user_type_id bigint,
        max_length int, precision int, scale int, collation_name string, is_nullable boolean""",
    "cat_indexes": "database_id bigint, object_id bigint, index_id bigint, is_primary_key boolean",
    "cat_index_columns": """
        database_id bigint, object_id bigint, index_id bigint, column_id bigint, key_ordinal int""",
    "load_requests": """
        request_id bigint, kind string, requested_at timestamp_ntz,
        source_server string, source_database string, source_schema string, source_object string,
        target_database string, target_schema string, target_object string,
        source_columns string, target_columns string, key_columns string,
        key_prefix string, key_suffix string, force_nullability boolean""",
    "load_tasks": "request_id bigint, folder_name string, project_name string, package_name string, task_name string",
    "ledger_lines": """
        journal_id bigint, line_no int, account_code string, amount decimal(19,4), currency string,
        fx_rate double, posted_on date, entered_at timestamp_ntz, is_reversal boolean, memo string,
        row_version binary""",
    "account_extracts": """
        extract_date date, account_code string, holder_name string, region_code string, branch_no string,
        balance string, opened_on string""",
}
