"""Suggestion lists built with strategies other than plain area popularity."""
