"""Declared schemas (Spark DDL) of the forum tables and of the derived tables.

Reading with a declared schema saves an inference pass and keeps types stable
between runs and formats.
"""

POSTS = (
    "Id bigint, PostTypeId int, AcceptedAnswerId bigint, ParentId bigint, "
    "CreationDate timestamp_ntz, Score int, ViewCount int, Body string, OwnerUserId bigint, "
    "LastActivityDate timestamp_ntz, Title string, Tags string, AnswerCount int, "
    "CommentCount int, FavoriteCount int"
)

USERS = (
    "Id bigint, Reputation int, CreationDate timestamp_ntz, DisplayName string, "
    "LastAccessDate timestamp_ntz, Location string, Views int, UpVotes int, DownVotes int, "
    "AccountId bigint"
)

VOTES = (
    "Id bigint, PostId bigint, VoteTypeId int, UserId bigint, BountyAmount int, "
    "CreationDate timestamp_ntz"
)

BADGES = (
    "Id bigint, UserId bigint, Name string, Date timestamp_ntz, Class int, TagBased boolean"
)

DUMP_LINES = (
"file string, line_no bigint, value string")

#: Typed tables that the dump parsers produce (the analysis's own layout).
INGESTED_POSTS = (
    "CreationDate timestamp_ntz, Id bigint, PostTypeId bigint, Score bigint, OwnerUserId bigint, "
    "ParentId bigint, AnswerCount bigint, CommentCount bigint, FavoriteCount bigint, "
    "AcceptedAnswerId bigint, PostLength bigint, MathRatio double"
)
INGESTED_USERS = (
    "Id bigint, Reputation bigint, CreationDate timestamp_ntz, DisplayName string, Views bigint, "
    "UpVotes bigint, DownVotes bigint, AccountId bigint"
)
INGESTED_BADGES = (
    "Id bigint, UserId bigint, Name string, Date timestamp_ntz, Class bigint"
)
INGESTED_VOTES = (
    "CreationDate timestamp_ntz, Id bigint, PostId bigint, VoteTypeId bigint"
)

FEATURES = (
    "Id bigint, Reputation bigint, OwnerUserId bigint, Answer_Counts bigint, "
    "Question_Counts bigint, Average_OP_Reputation double, Average_Response_Time double, "
    "Average_Post_Length double, Average_Math_Ratio double, response_time_seconds bigint, "
    "top_user int"
)

#: Predictors of the top-user model, in the order the analysis lists them.
MODEL_FEATURES = [
    "Answer_Counts",
    "Question_Counts",
    "Average_OP_Reputation",
    "Average_Post_Length",
    "Average_Math_Ratio",
    "response_time_seconds",
]

#: Reputation at or above which a user counts as a top user (99th percentile of the site).
TOP_USER_THRESHOLD = 2579
