"""Names shared by producers and consumers of the feeds.

One definition drives both the landing side and the curation side, so a feed
cannot be landed under one label and read under another.
"""

from __future__ import annotations

# Feed kinds as the feed catalog names them.
KIND_EVENTS = "events"
KIND_NEWS = "news"
KIND_POSTS = "posts"

# Topics: digests go to the JSON topic, social posts to the plain-text topic.
DIGEST_TOPIC = "event-digests"
POST_TOPIC = "post-stream"


# Messages whose HTML-escaped text is longer than this many code points are
# sent as an attachment instead of inline.
INLINE_LIMIT = 4000
ATTACHMENT_NAME = "event.txt"

# Substrings of a delivery error that mean the chat is gone for good
# (case-sensitive, as the chat service writes them).
PERMANENT_FAILURE_MARKERS = ("bot was blocked", "chat not found")

# The bot's user name, accepted after /start in group chats.
BOT_USERNAME = "EventDigestBot"

# Layout of a landed raw response, relative to the lake root.
LANDING_PREFIX = "raw_data"

# Reply to a start command ("You are subscribed to the mailing!").
SUBSCRIBED_REPLY = "You will get every new message here."
