"""Interfaces, offline defaults and hosted clients for embedding and chat models."""
