"""The reward campaign data model: two source tables and the curated table derived from them."""

from cdcflow.specs import (
    IntegerField,
    Records,
    TableSpec,
    StringField,
    schema_of,
    struct_type,
)

# Table and attribute names match those in the source system's change records.
PROGRESS_SPEC = TableSpec(
    source_name="user_Campaign",
    name="user_campaign",
    keys=("user_id", "campaign_id"),
    object_keys=("user_id", "created_at"),
    fields=(
        StringField("user_id", "userID"),
        StringField("campaign_id", "campaignID"),
        StringField("user_campaign_progress_state", "userCampaignProgressState"),
        StringField("created_at", "createdAt"),
        StringField("updated_at", "updatedAt"),
        IntegerField("total_task_rewards_earned", "totalTaskRewardsEarned"),
        Records(
            "progress_details",
            "progressDetails",
            (
                StringField("task_id", "taskID"),
                StringField(
                    "user_campaign_task_progress_state", "userCampaignTaskProgressState"
                ),
                StringField("validated_at", "validatedAt"),
                StringField("validation_failure_reason", "validationFailureReason"),
                IntegerField("reward_earned", "rewardEarned"),
            ),
        ),
    ),
)

CAMPAIGN_SPEC = TableSpec(
    source_name="campaignInfo",
    name="campaign_info",
    keys=("campaign_id",),
    object_keys=("campaign_id",),
    fields=(
        StringField("campaign_id", "campaignID"),
        StringField("title", "title"),
        StringField("reward_claim_deadline", "rewardClaimDeadline"),
        StringField("ends_at_timestamp", "endsAtTimestamp"),
        StringField("created_at", "createdAt"),
        StringField("updated_at", "updatedAt"),
        Records(
            "campaign_tasks",
            "campaignTasks",
            (
                StringField("task_id", "taskID"),
                IntegerField("reward_amount", "rewardAmount"),
                StringField("task_deadline", "taskDeadline"),
            ),
        ),
    ),
)

SOURCE_TABLES = (PROGRESS_SPEC, CAMPAIGN_SPEC)

ITEM_KEY_COLUMNS = list(PROGRESS_SPEC.keys)
ITEM_STATE_COLUMN = "user_campaign_progress_state"
ITEM_TOTAL_COLUMN = "total_task_rewards_earned"
TASK_STATE_COLUMN = "user_campaign_task_progress_state"

# States are free text in the source; these are the values the jobs recognize.
IN_PROGRESS = "INPROGRESS"
COMPLETED_STATES = ("COMPLETED", "CLAIMED")
PENDING = "PENDING"
VALIDATED = "VALIDATED"
FAILED = "FAILED"

# One row per user, campaign and task: the item's scalar columns, the task fields and the task deadline.
CURATED_SCHEMA = schema_of(
    [PROGRESS_SPEC.schema[column] for column in PROGRESS_SPEC.scalar_columns],
    struct_type(PROGRESS_SPEC.list_field.fields),
    task_deadline="string",
)
CURATED_COLUMNS = CURATED_SCHEMA.fieldNames()
CURATED_PARTITION_COLUMN = "created_at"
