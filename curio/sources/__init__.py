"""Readers: warehouse tables, raw API responses, JSON file trees and remote services."""
