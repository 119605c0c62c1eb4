"""Resumable jobs that apply the transformation plans to a warehouse."""
