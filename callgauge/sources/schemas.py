"""DDL schemas of the input tables.

Fields whose JSON type varies between rows (`result`, `accepted`, `record`, ...) are stored as JSON strings,
so that 1, 1.0, "1" and true remain distinct. In the log tables (model results, memory operations, battles and
agent runs), the first column is a sequence number in arrival order, and rows may arrive late or be duplicated.
"""

_TURN_LOG_TYPE = (
    "array<struct<calls: array<string>, outputs: array<string>, state: string>>"
)
_DATAFLOW_TYPE = "array<struct<name: string, relation: string, parents: array<string>>>"
_AGENT_TYPE = """struct<
    name: string, categories: array<string>, models: array<string>, tools: array<string>,
    frameworks: array<string>, tool_categories: array<string>, skill: double, modification_needed: boolean>"""

MODEL_REGISTRY = """
    model string, display_name string, url string, org string, license string,
    input_price double, output_price double, is_fc_model boolean, underscore_to_dot boolean"""

TOOLKIT_DOCS = "class_name string, line_no int, doc string"

EVAL_CASES = f"""
    case_id string, dataset string, line_no bigint,
    question array<array<struct<role: string, content: string>>>,
    function_docs string, accepted string, involved_classes array<string>,
    missed_function array<struct<turn: int, names: array<string>>>,
    scenario string, format_pos bigint, replay_log {_TURN_LOG_TYPE}"""

MODEL_RESULTS = f"""
    write_id bigint, written_at timestamp, model string, entry_id string, result string,
    latency string, input_token_count string, output_token_count string,
    inference_log {_TURN_LOG_TYPE}, traceback string"""

MEMORY_OPS = """
    op_id bigint, ts timestamp, model string, scenario string, backend string, tier string,
    op string, mem_key string, slot int, text string, embedding array<float>"""

BATTLES = f"""
    battle_id bigint, ts timestamp, agent_a {_AGENT_TYPE}, agent_b {_AGENT_TYPE}, rating string, prompt string,
    user_id bigint, user_name string, user_bio string, user_role string,
    saved boolean, likes int, dislikes int"""

AGENT_RUNS = """
    run_id bigint, ts timestamp, agent string, is_success boolean, output string,
    forward_call string, undo_call string, undo_ok boolean"""

API_DOCS = "api_id bigint, hub string, record string, embedding array<float>"

API_QUESTIONS = f"""
    question_id bigint, hub string, text string, api_id bigint, domain string,
    refs array<struct<code: string, tree: string, flow: {_DATAFLOW_TYPE}>>, embedding array<float>"""

API_RESPONSES = f"""
    response_id bigint, model string, question_id bigint, text string, code string, tree string, flow {_DATAFLOW_TYPE}"""

SOURCE_DOCS = """
    doc_id bigint, path string, doctype string, content string, sentence_vectors array<array<float>>,
    replies array<struct<
        questions: string,
        answers: array<struct<cot_answer: string, model_answer: string, error: string>>,
        calls: int, prompt_tokens: int, completion_tokens: int,
        started_at: timestamp, ended_at: timestamp>>"""

AGENT_TASKS = """
    task_uid string, is_live_benchmark int, task_complexity string, task_domain string, query string,
    tool_names string, query_word_count int, num_available_tools int, total_params int,
    total_required_params int, avg_param_description_length double, tool_description_total_length int,
    query_aspects string, tool_aspects string, query_aspect_count int, tool_aspect_count int,
    aspect_overlap_count int, aspect_coverage_ratio double, aspect_mismatch_count int,
    query_tool_token_jaccard double, query_tool_action_overlap int, tool_action_verb_count int,
    risky_tool_action_count int, query_multi_intent_score int, query_specificity_score int,
    query_unique_token_ratio double, query_code_signal int, query_temporal_signal int,
    query_sensitive_data_signal int, param_type_diversity int, structured_param_ratio double,
    schema_rigidity_score double, can_answer int"""

TASK_LEXICON = "kind string, line_no bigint, word string, aspect string"

PAGES = "page_id bigint, url string, html string"

TABLES = {
    "model_registry": MODEL_REGISTRY,
    "toolkit_docs": TOOLKIT_DOCS,
    "eval_cases": EVAL_CASES,
    "model_results": MODEL_RESULTS,
    "memory_ops": MEMORY_OPS,
    "battles": BATTLES,
    "agent_runs": AGENT_RUNS,
    "api_docs": API_DOCS,
    "api_questions": API_QUESTIONS,
    "api_responses": API_RESPONSES,
    "source_docs": SOURCE_DOCS,
    "agent_tasks": AGENT_TASKS,
    "task_lexicon": TASK_LEXICON,
    "pages": PAGES,
}

# Spark writes JSON timestamps with millisecond precision by default, which could reorder closely spaced log entries.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
