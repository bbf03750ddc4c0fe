"""Tests for the corpus operators. All texts, pages and chats used here are synthetic."""
