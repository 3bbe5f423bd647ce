"""Account analytics: onboarding, activity, retention and user groups."""
