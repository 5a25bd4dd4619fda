import pytest

from coursegrid.plans import access, chat
from tests.conftest import table_dir
from tests.oracle import assert_same, duck

CASES = [
    (access, "verify_credentials", access.VERIFY_CREDENTIALS_SQL),
    (access, "login_outcomes", access.LOGIN_OUTCOMES_SQL),
    (access, "failed_login_bursts", access.FAILED_LOGIN_BURSTS_SQL),
    (access, "login_success_rate_daily", access.LOGIN_SUCCESS_RATE_DAILY_SQL),
    (access, "duplicate_form_submits", access.DUPLICATE_FORM_SUBMITS_SQL),
    (access, "resolve_tokens", access.RESOLVE_TOKENS_SQL),
    (access, "course_membership", access.COURSE_MEMBERSHIP_SQL),
    (access, "chat_admission_audit", access.CHAT_ADMISSION_AUDIT_SQL),
    (access, "unentitled_admissions_by_course", access.UNENTITLED_ADMISSIONS_BY_COURSE_SQL),
    (access, "token_format_audit", access.TOKEN_FORMAT_AUDIT_SQL),
    (access, "display_names", access.DISPLAY_NAMES_SQL),
    (chat, "channel_history", chat.CHANNEL_HISTORY_SQL),
    (chat, "channel_transcripts", chat.CHANNEL_TRANSCRIPTS_SQL),
    (chat, "channel_history_export", chat.CHANNEL_HISTORY_EXPORT_SQL),
    (chat, "channel_daily_activity", chat.CHANNEL_DAILY_ACTIVITY_SQL),
    (chat, "top_channels_by_messages", chat.TOP_CHANNELS_BY_MESSAGES_SQL),
    (chat, "top_posters_per_channel", chat.TOP_POSTERS_PER_CHANNEL_SQL),
    (chat, "non_member_posts", chat.NON_MEMBER_POSTS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data, module, name, sql):
    path = table_dir(data)
    assert_same(getattr(module, name)(spark, path), duck(path), sql)
